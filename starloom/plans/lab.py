"""Computer-lab usage mart: semester and time-of-day dimensions and a usage
count fact.

Inputs are generic tables: ``uselog`` (student_id, log_date, log_time) and
``students`` (student_id, major_code, class_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import lab_time_band, lab_time_dim, semester, semester_dim
from starloom.sources.sinks import write_tables


def lab_usage_fact(uselog: DataFrame, students: DataFrame) -> DataFrame:
    """Usage counts by semester, time-of-day band, major and class."""
    return (uselog.select("student_id", "log_date", "log_time")
            .join(students.select("student_id", "major_code", "class_id"), "student_id")
            .groupBy(semester("log_date").alias("sem_id"), lab_time_band("log_time").alias("time_id"),
                     "major_code", "class_id")
            .agg(F.count(F.lit(1)).alias("total_usage")))


def build_lab_mart(uselog: DataFrame, students: DataFrame, target: str) -> dict[str, str]:
    """Write the semester (2 rows) and lab-time (3 rows) dimensions and the fact."""
    spark = uselog.sparkSession
    return write_tables({"semester_dim": semester_dim(spark), "lab_time_dim": lab_time_dim(spark),
                         "usage_fact": lab_usage_fact(uselog, students)}, target)
