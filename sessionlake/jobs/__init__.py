"""Ready-made jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame; jobs that write put their output under the session's shared
checkpoint folder (see ``sessionlake.sources.workdir``) unless given a
place. The default parameters describe one example run over the shipped
tables: the run's fixed current time ``AS_OF`` and the days named below.
"""

# The run's fixed current time used by the example jobs.
AS_OF = "2025-06-01 00:00:00+00:00"
