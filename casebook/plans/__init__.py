"""End-to-end jobs.  Each takes a session and the folder of registry tables
(plus, for jobs that write, an output folder) and returns a DataFrame."""
