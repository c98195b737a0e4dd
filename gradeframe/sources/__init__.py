"""Readers for the course-tool exports."""

from gradeframe.sources.tables import SCHEMAS, CourseTables, read_table

__all__ = ["SCHEMAS", "CourseTables", "read_table"]
