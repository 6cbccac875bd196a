"""Models, marts, dashboard queries, checks and jobs composed from operators."""
