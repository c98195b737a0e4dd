"""Column -> Column expressions used by the operators; none needs a Python UDF."""

from gradeframe.functions.quiz import (canonical_topic, export_name_parts, slot_end, slot_start,
                                       topic_column, version_matches)
from gradeframe.functions.text import (assignment_id, extract_practical, format_id, is_present,
                                       parse_decimal, parse_percent, parse_percent_digits, strip_parentheses)
from gradeframe.functions.timefmt import (at_time_of_day, clock_hour, parse_submitted,
                                          seconds_between, slot_label, time_of_day_ok)

__all__ = [
    "assignment_id", "at_time_of_day", "canonical_topic", "clock_hour", "export_name_parts",
    "extract_practical", "format_id", "is_present", "parse_decimal", "parse_percent",
    "parse_percent_digits", "parse_submitted", "seconds_between", "slot_end", "slot_label", "slot_start",
    "strip_parentheses", "time_of_day_ok", "topic_column", "version_matches",
]
