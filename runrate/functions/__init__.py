"""Row-level column expressions shared by all jobs."""

from pyspark.sql import Column

ColumnOrName = Column | str
