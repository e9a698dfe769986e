"""Which jobs are in demand and what they pay, by the phrases of their subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.text import company_key
from jobpulse.functions.time import ms_week_start

#: A letter or decimal digit, and the letters, combining marks and digits that follow.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def job_phrase_trend(table: DataFrame) -> DataFrame:
    """Per UTC week and two-word phrase: postings whose subject holds it, their share of the week and mean salary.

    Case, punctuation and white space don't matter, nor whether letters are composed.
    A subject counts once for each phrase.  Postings without a time are left out;
    those without a subject count in the week's total only.

    Postings are summed per week and subject before subjects are taken apart, so
    repeated ones are normalized once and no row is copied for every phrase.
    """
    week = ms_week_start(F.col("timestamp_iso")).alias("week_start")
    subjects = table.where("timestamp_iso is not null").groupBy(week, "subject").agg(
        F.count(F.lit(1)).alias("n"), F.sum("average_salary").alias("salary_sum"), F.count("average_salary").alias("salary_n")
    )
    weeks = subjects.groupBy("week_start").agg(F.sum("n").alias("week_postings"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    neighbours = F.transform(F.slice("words", 2, F.size("words")), lambda word, i: F.concat_ws(" ", F.get("words", i), word))
    known = subjects.where("subject is not null").withColumn("text", company_key(F.col("subject"))).withColumn("words", words)
    phrases = known.withColumn("phrase", F.explode(F.array_distinct(neighbours)))
    sums = phrases.groupBy("week_start", "phrase").agg(*(F.sum(c).alias(c) for c in ("n", "salary_sum", "salary_n")))
    return sums.join(weeks, "week_start").select(
        "week_start",
        "phrase",
        F.col("n").alias("postings"),
        (F.col("n") / F.col("week_postings")).alias("share"),
        F.try_divide("salary_sum", "salary_n").alias("avg_average_salary"),
    )


# Reference SQL (DuckDB dialect, over a view named ``served_postings``).
JOB_PHRASE_TREND_SQL = rf"""
WITH t AS (
  SELECT CAST(date_trunc('week', epoch_ms(timestamp_iso)) AS DATE) AS week_start, average_salary,
         regexp_extract_all(lower(nfc_normalize(subject)), '{WORD}') AS w
  FROM served_postings WHERE timestamp_iso IS NOT NULL),
p AS (
  SELECT week_start, average_salary,
         unnest(list_distinct(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS phrase
  FROM t),
n AS (SELECT week_start, count(*) AS n FROM t GROUP BY 1)
SELECT week_start, phrase, count(*) AS postings, count(*) / any_value(n) AS share,
       avg(average_salary) AS avg_average_salary
FROM p JOIN n USING (week_start) GROUP BY 1, 2
"""
