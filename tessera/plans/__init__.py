"""End-to-end jobs.  Each module holds DataFrame-level jobs, a ``run_*``
function per job that loads its tables from a folder, and reference SQL
(DuckDB dialect, over views named like the tables) for jobs whose result SQL
can state exactly."""
