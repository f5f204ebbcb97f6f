"""forumlake: a Spark-native lakehouse for discussion-forum posts and comments.

Raw dumps and message topics land in bronze tables, are enriched into silver
tables (deletion and moderator flags, link-spam scoring), and are modelled
into a gold star schema (seven dimensions, two facts) that dashboards and
analysts query with Spark SQL.  Everything is plain DataFrame code, so the
same functions serve batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
