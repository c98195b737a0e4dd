"""Quiz preparation: timetable slots, per-student slots, invite lists and blank
attendance sheets.

The timetable is a small per-course dimension; Spark broadcasts it when its
measured size allows. Grouping by slot or section happens once with
``groupBy``/``partitionBy``, never one pass per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeframe.functions import clock_hour, extract_practical, slot_label


def timetable_slots(timetable: DataFrame) -> DataFrame:
    """Section code and ``day.hour`` slot label of every timetable row."""
    hour = clock_hour("time_text")
    day = F.substring("day_text", 1, 1)
    return timetable.select(
        "course_id", "row_no",
        F.substring("section", 1, 7).alias("practical"),
        day.alias("day"),
        hour.alias("hour"),
        F.when(hour.isNotNull(), slot_label(day, hour)).alias("slot"),
    )


def student_slots(class_rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Each class-list row with the slot of every timetable row of its practical;
    no match (or no practical) keeps the row with a null slot."""
    s = slots.select("course_id", "practical", "slot")
    return class_rows.join(s, ["course_id", "practical"], "left").select(
        "course_id", "row_no", "email", "login", "practical", "slot"
    )


def invite_missing_emails(assigned: DataFrame) -> DataFrame:
    """Students who cannot be invited because the roster gives no email."""
    return assigned.where(F.col("email").isNull()).select("course_id", "row_no", "login", "practical", "slot")


def quiz_invites(assigned: DataFrame) -> DataFrame:
    """Per course and slot, the invite list: emails joined with ``', '`` in
    gradebook order, duplicates kept; a slot whose students lack emails gives ``''``."""
    ordered = F.array_sort(F.collect_list(F.when(F.col("email").isNotNull(),
                                                 F.struct(F.col("row_no"), F.col("email")))))
    return (
        assigned.where(F.col("slot").isNotNull())
        .groupBy("course_id", "slot")
        .agg(ordered.alias("_emails"), F.count(F.lit(1)).alias("students"))
        .select("course_id", "slot", "students",
                F.array_join(F.transform("_emails", lambda x: x["email"]), ", ").alias("emails"))
    )


def quiz_invite_text(enrolled: DataFrame, slots: DataFrame, title: str | None = None) -> DataFrame:
    """The printable invite block of each slot: a ruled banner with the title (by
    default the course) and the slot, then its students' emails in the order of the
    gradebook, those of one student in the order of the roster."""
    rule = "-" * 24
    students = enrolled.select("course_id", "row_no", "roster_row", "email", extract_practical("section").alias("practical"))
    listed = students.join(slots.where(F.col("slot").isNotNull()).select("course_id", "practical", "slot"), ["course_id", "practical"])
    emails = F.array_sort(F.collect_list(F.when(F.col("email").isNotNull(), F.struct("row_no", "roster_row", "email"))))
    heading = F.col("course_id") if title is None else F.lit(title)
    return listed.groupBy("course_id", "slot").agg(emails.alias("emails")).select("course_id", "slot", F.concat(
        F.lit(f"\n\n{rule}\n"), heading, F.lit(" - QUIZ "), F.col("slot"), F.lit(f"\n\n{rule}\n"),
        F.array_join(F.col("emails.email"), ", "), F.lit("\n\n")).alias("text"))


def quiz_slot_clashes(gradebook: DataFrame, assigned: DataFrame, slots: DataFrame) -> DataFrame:
    """Students whose quizzes in several courses share a slot: a row for each such
    course, with the others and with the course's slots in which the student has no quiz."""
    numbers = gradebook.where((F.col("row_no") >= 2) & F.col("student_num").isNotNull()).select("course_id", "row_no", "student_num")
    held = numbers.join(assigned.where(F.col("slot").isNotNull()).select("course_id", "row_no", "slot"), ["course_id", "row_no"]).select(
        "student_num", "course_id", "slot").distinct()
    shared = held.groupBy("student_num", "slot").agg(F.array_sort(F.collect_set("course_id")).alias("courses")).where(F.size("courses") > 1)
    busy = held.groupBy("student_num").agg(F.collect_set("slot").alias("busy"))
    offered = slots.groupBy("course_id").agg(F.array_sort(F.collect_set("slot")).alias("offered"))
    return (
        shared.select("student_num", "slot", "courses", F.explode("courses").alias("course_id"))
        .join(busy, "student_num").join(offered, "course_id")
        .select("student_num", "slot", "course_id", F.array_remove("courses", F.col("course_id")).alias("other_courses"),
                F.array_except("offered", "busy").alias("free_slots"))
    )


def attendance_sheets(class_rows: DataFrame) -> DataFrame:
    """Blank sign-in rows, one sheet per practical; lecture-only students are left out."""
    blank = F.lit("")
    return class_rows.where(F.col("practical").isNotNull()).select(
        "course_id", F.col("practical").alias("sheet"), "row_no", "email", "login", "student_num_text",
        "practical", blank.alias("present_text"), blank.alias("time_out"), blank.alias("comments"),
    )


def students_without_practical(gradebook: DataFrame) -> DataFrame:
    """Gradebook students whose section names no practical."""
    return gradebook.where((F.col("row_no") >= 2) & extract_practical("section").isNull()).select(
        "course_id", "row_no", "login", "section")


def shared_slot_sections(slots: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per course and slot: the practicals sharing it and how many students sit it."""
    per_slot = slots.where(F.col("slot").isNotNull()).groupBy("course_id", "slot").agg(
        F.array_sort(F.collect_set("practical")).alias("practicals"))
    counts = assigned.where(F.col("slot").isNotNull()).groupBy("course_id", "slot").agg(
        F.count(F.lit(1)).alias("students"), F.count("email").alias("with_email"))
    return per_slot.join(counts, ["course_id", "slot"], "left").select(
        "course_id", "slot", "practicals",
        F.coalesce("students", F.lit(0)).cast("long").alias("students"),
        F.coalesce("with_email", F.lit(0)).cast("long").alias("with_email"),
    )


def unscheduled_practicals(class_rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Practicals with students but no usable slot ('no slot'), or listed in the
    timetable more than once ('listed twice')."""
    students = class_rows.where(F.col("practical").isNotNull()).groupBy("course_id", "practical").agg(
        F.count(F.lit(1)).alias("students"))
    listed = slots.groupBy("course_id", "practical").agg(
        F.count("slot").alias("usable"), F.count(F.lit(1)).alias("listed"),
        F.count_distinct("slot").alias("slots"))
    j = students.join(listed, ["course_id", "practical"], "left")
    status = (
        F.when(F.coalesce("usable", F.lit(0)) == 0, F.lit("no slot"))
        .when(F.col("listed") >= 2, F.lit("listed twice"))
    )
    return j.select("course_id", "practical", status.alias("status"), "students",
                    F.coalesce("slots", F.lit(0)).cast("long").alias("slots")).where(F.col("status").isNotNull())


def wrong_slot_submissions(landed: DataFrame, assigned: DataFrame) -> DataFrame:
    """Students who submitted to a quiz file of a slot other than their own."""
    own = (
        assigned.where(F.col("email").isNotNull() & F.col("slot").isNotNull())
        .groupBy("course_id", "email").agg(F.array_sort(F.collect_set("slot")).alias("own_slots"))
    )
    files = landed.where(F.col("email").isNotNull()).select(
        "course_id", "email", "file", slot_label("day", "hour").alias("file_slot")).distinct()
    return (
        files.join(own, ["course_id", "email"])
        .where(~F.array_contains("own_slots", F.col("file_slot")))
        .select("course_id", "email", "file", "file_slot", "own_slots")
    )
