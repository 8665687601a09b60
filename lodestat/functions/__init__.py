"""Column expressions used by the jobs.  All but the HTML and response
helpers are built from Spark's own functions and stay inside whole-stage
code generation."""
