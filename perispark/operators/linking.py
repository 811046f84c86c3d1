"""Finding the different identifiers under which one person's exams were filed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perispark.functions.text import is_blank
from perispark.session import cut_lineage


def _plain(name: Column) -> Column:
    """A name without white space at its ends and in lower case; null when nothing is left."""
    bare = F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))
    return F.when(bare != "", bare)


def identity_marks(exams: DataFrame) -> DataFrame:
    """``patient_id, mark``: what tells that two identifiers are one person's, the number or the name with the birth date."""
    number = F.when(F.col("patient_id").rlike(r"\A[0-9]+\z"), F.regexp_replace("patient_id", r"\A0+(?=[0-9])", ""))
    last, first, born = _plain(F.col("last_name")), _plain(F.col("first_name")), F.when(_plain(F.col("dob")).isNotNull(), F.col("dob"))
    person = F.when(last.isNotNull() & first.isNotNull() & born.isNotNull(), F.to_json(F.array(last, first, born)))
    return (exams.select("patient_id", F.explode(F.array(number, person)).alias("mark"))
            .where("mark IS NOT NULL").distinct())


def smallest_linked(marks: DataFrame) -> DataFrame:
    """``patient_id, person_id`` of the identifiers that share a mark with another one, over any number of steps.

    In each round an identifier takes the smallest label met at its marks, and then that label's
    own label, so long chains shorten by half.  The rounds end when no label changes.
    """
    shared = marks.groupBy("mark").count().where("count > 1").select("mark")
    marks = cut_lineage(marks.join(shared, "mark"))
    labels = cut_lineage(marks.select("patient_id", F.col("patient_id").alias("person_id")).distinct())
    while True:
        met = marks.join(labels, "patient_id").groupBy("mark").agg(F.min("person_id").alias("least"))
        near = marks.join(met, "mark").groupBy("patient_id").agg(F.min("least").alias("near"))
        beyond = near.select(F.col("patient_id").alias("near"), F.col("near").alias("beyond"))
        moved = cut_lineage(labels.join(near.join(beyond, "near"), "patient_id").select(
            "patient_id", F.least("near", "beyond").alias("person_id"), F.col("person_id").alias("before")))
        labels = moved.select("patient_id", "person_id")
        if moved.where("person_id <> before").isEmpty():
            return labels


def link_patients(exams: DataFrame) -> DataFrame:
    """One row per identifier: the smallest identifier of its person, how many the person has, and its exams."""
    known = cut_lineage(exams.where(~is_blank(F.col("patient_id"))).select("patient_id", "last_name", "first_name", "dob"))
    counts = known.groupBy("patient_id").agg(F.count("*").alias("n_exams"))
    people = cut_lineage(counts.join(smallest_linked(identity_marks(known)), "patient_id", "left").select(
        "patient_id", F.coalesce("person_id", "patient_id").alias("person_id"), "n_exams"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("n_identifiers"))
    return people.join(sizes, "person_id").select("patient_id", "person_id", "n_identifiers", "n_exams")
