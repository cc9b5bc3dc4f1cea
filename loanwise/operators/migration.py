"""How borrowers move between grades from one weekly delivery to the next.

After each delivery a loan is known by its latest row. A borrower who then has one row is scored from it alone,
and one with several is quarantined. So every row is scored once, and a delivery only changes the borrowers
whose rows come or go with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.operators import scoring
from loanwise.operators.entities import add_member_key
from loanwise.operators.policy import STANDARD, ScoringPolicy

ABSENT = "absent"
STATES = (ABSENT, "ungraded", "A", "B", "C", "D", "E", "F")


def _versions(extract: DataFrame, policy: ScoringPolicy) -> DataFrame:
    """Every delivered row with its borrower, the batches in which it comes and in which it is replaced, and
    the borrower's state while it is the only row."""
    rows = add_member_key(extract.dropDuplicates(["id", "batch_id"]))
    deliveries = rows.select("id", "batch_id", "member_id")
    later = F.lead("batch_id").over(Window.partitionBy("id").orderBy("batch_id"))
    inputs = scoring.own_row_inputs(rows, "batch_id")
    grade = scoring.final_grade(scoring.score_expr(policy), policy)
    scored = inputs.select(F.col("loan_id").alias("id"), "batch_id", F.coalesce(grade, F.lit("ungraded")).alias("state"))
    return deliveries.withColumn("until", later).join(scored, ["id", "batch_id"], "left")


def grade_migration(extract: DataFrame, policy: ScoringPolicy = STANDARD) -> DataFrame:
    """Per ``batch_id``, how many borrowers (``members``) went from ``from_grade`` to ``to_grade``, those who stayed
    included. Without a score row a borrower is ``absent``, with a NULL score ``ungraded``; nobody is there
    before the first batch. Batches follow in text order, and repeated rows count once."""
    states = F.array(*map(F.lit, STATES))
    code = F.array_position(states, F.coalesce("state", F.lit(ABSENT))) - 1
    versions = _versions(extract, policy).withColumn("code", code)
    events = versions.select("member_id", F.inline(F.array(
        F.struct(F.col("batch_id"), F.lit(1).alias("rows"), F.col("code")),
        F.struct(F.col("until").alias("batch_id"), F.lit(-1).alias("rows"), (-F.col("code")).alias("code")),
    ))).where("batch_id is not null")
    # One row per borrower and batch, however many rows the borrower has.
    changes = events.groupBy("member_id", "batch_id").agg(F.sum("rows").alias("rows"), F.sum("code").alias("code"))

    history = Window.partitionBy("member_id").orderBy("batch_id")
    upto = history.rowsBetween(Window.unboundedPreceding, 0)
    # With one row left, the sum of all codes that came and went is the code of that row.
    after = F.when(F.sum("rows").over(upto) == 1, F.sum("code").over(upto)).otherwise(0)
    moves = changes.withColumn("to", after).withColumn("from", F.coalesce(F.lag("to").over(history), F.lit(0)))
    moves = moves.groupBy("batch_id", "from", "to").agg(F.count("*").alias("members"))

    # Borrowers without a change in a batch stay where the batches before had brought them.
    flows = moves.select("batch_id", F.inline(F.array(
        F.struct(F.col("to").alias("code"), F.col("members").alias("gained"), F.lit(0).alias("left")),
        F.struct(F.col("from").alias("code"), F.lit(0).alias("gained"), F.col("members").alias("left")),
    )))
    everywhere = moves.select("batch_id").distinct().select(
        "batch_id", F.explode(F.sequence(F.lit(1), F.lit(len(STATES) - 1))).alias("code"), F.lit(0).alias("gained"), F.lit(0).alias("left")
    )
    flows = flows.unionByName(everywhere).groupBy("batch_id", "code").agg(F.sum("gained").alias("gained"), F.sum("left").alias("left"))
    before = Window.partitionBy("code").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    stayed = F.coalesce(F.sum(F.col("gained") - F.col("left")).over(before), F.lit(0)) - F.col("left")
    stayed = flows.where("code > 0").select("batch_id", F.col("code").alias("from"), F.col("code").alias("to"), stayed.alias("members"))

    total = moves.unionByName(stayed).groupBy("batch_id", "from", "to").agg(F.sum("members").alias("members"))
    name = lambda code: F.get(states, F.col(code).cast("int"))
    return total.where("members > 0 and (`from` > 0 or `to` > 0)").select(
        "batch_id", name("from").alias("from_grade"), name("to").alias("to_grade"), "members"
    )
