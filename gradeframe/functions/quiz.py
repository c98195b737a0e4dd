"""Column expressions specific to timed-quiz exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeframe.policy import QuizPolicy


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def export_name_parts(file) -> Column:
    """``<day>.<hour>.<version>[.<more>].xlsx`` split into a struct of
    ``day int``, ``hour int``, ``version string`` and ``name_ok boolean``.

    The name is fine when it has at least three dot parts, the first two all
    digits and the third exactly ``1``, ``2`` or ``3``; extra parts are ignored.
    """
    parts = F.split(_c(file), r"\.", -1)
    p1, p2, p3 = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    ok = (
        (F.size(parts) >= 3)
        & F.coalesce(p1.rlike(r"^[0-9]+\z"), F.lit(False))
        & F.coalesce(p2.rlike(r"^[0-9]+\z"), F.lit(False))
        & F.coalesce(p3.isin("1", "2", "3"), F.lit(False))
    )
    return F.struct(
        F.when(ok, p1.try_cast("int")).alias("day"),
        F.when(ok, p2.try_cast("int")).alias("hour"),
        F.when(ok, p3).alias("version"),
        ok.alias("name_ok"),
    )


def slot_start(day, hour, policy: QuizPolicy) -> Column:
    """Start of a quiz slot: the policy anchor plus ``day`` days (after the day
    shifts) plus ``hour`` hours; null where that is no date. The anchor is written
    as text, because a Python time would pass through the driver's time zone."""
    d = _c(day)
    shifted = d
    for src, dst in policy.day_shifts:
        shifted = F.when(d == F.lit(src), F.lit(dst)).otherwise(shifted)
    anchor = F.lit(policy.anchor.isoformat(" ")).cast("timestamp_ntz")
    return F.try_add(anchor, F.try_make_interval(days=shifted, hours=_c(hour)))


def slot_end(start, policy: QuizPolicy) -> Column:
    return _c(start) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(policy.slot_minutes))


def version_matches(student_num, version, policy: QuizPolicy) -> Column:
    """Whether the last digit of the student number is allowed for the quiz
    version; a missing number or unknown version fails."""
    last = F.pmod(_c(student_num), F.lit(10))
    check = F.lit(False)
    for ver, digits in policy.version_digits:
        check = F.when(_c(version) == F.lit(ver), last.isin(*digits)).otherwise(check)
    return F.coalesce(check, F.lit(False))


def canonical_topic(title, policy: QuizPolicy) -> Column:
    """First policy topic, in list order, contained in the title ignoring case."""
    t = F.lower(_c(title))
    out = F.lit(None).cast("string")
    for topic in reversed(policy.topics):
        out = F.when(F.contains(t, F.lit(topic.lower())), F.lit(topic)).otherwise(out)
    return out


def topic_column(topic: str) -> str:
    """Output column name of a topic in the topic matrix."""
    return topic.lower()
