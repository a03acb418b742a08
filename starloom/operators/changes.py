"""Change-data operators: validating a change feed, collapsing it, and merging it into a
current-state table (type 1) or a version history (type 2).

A change row carries a key, a global sequence number, an operation (I insert, U update,
D delete), when it happened and, for I and U, the whole new image of the record.  Rows with
the same sequence number are copies of one change.  Order of application is the sequence
number, never the arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import lead_and_ordinal

VALID_OPS = ("I", "U", "D")


def quarantine_changes(feed: DataFrame, op: str = "op", keep: list[str] | None = None) -> DataFrame:
    """Rows whose operation is NULL or not exactly one of I, U, D; copies included."""
    keep = keep or feed.columns
    reason = F.when(F.col(op).isNull(), "null op").otherwise("unknown op")
    return feed.where(F.col(op).isNull() | ~F.col(op).isin(*VALID_OPS)).select(*keep, reason.alias("reason"))


def valid_changes(feed: DataFrame, seq: str = "change_seq", op: str = "op") -> DataFrame:
    """Changes with a valid operation, one row per sequence number."""
    return feed.where(F.col(op).isin(*VALID_OPS)).dropDuplicates([seq])


def latest_change(changes: DataFrame, key: str, seq: str, columns: list[str]) -> DataFrame:
    """The change with the greatest sequence number per key (a partial aggregation)."""
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(seq)).alias("__c"))
    return latest.select(key, "__c.*")


def initial_state(records: DataFrame, key: str, attributes: list[str], seq: str = "last_change_seq") -> DataFrame:
    """A current-state table from an opening extract: no change applied yet, nothing deleted."""
    return records.select(key, *attributes, F.lit(None).cast("bigint").alias(seq), F.lit(False).alias("is_deleted"))


def merge_current_state(
    state: DataFrame,
    changes: DataFrame,
    key: str,
    attributes: list[str],
    seq: str = "change_seq",
    op: str = "op",
    state_seq: str = "last_change_seq",
) -> DataFrame:
    """Apply valid changes to a current-state table (type 1) and return the new state.

    The state keeps deleted keys as tombstones (``is_deleted``) with the sequence number of the
    delete, so a late change older than what was applied never undoes it, and re-applying a
    batch already merged changes nothing.  Only the latest change per key matters, because an
    I or U carries the whole image and a D removes it.
    """
    latest = latest_change(changes, key, seq, [seq, op, *attributes]).select(
        key, *[F.col(c).alias(f"__new_{c}") for c in [seq, op, *attributes]])
    joined = state.join(latest, key, "full_outer")
    new_seq, new_op = F.col(f"__new_{seq}"), F.col(f"__new_{op}")
    apply = new_seq.isNotNull() & (F.col(state_seq).isNull() | (new_seq > F.col(state_seq)))
    cols = [F.col(key)]
    for a in attributes:
        cols.append(F.when(apply, F.when(new_op == "D", F.lit(None)).otherwise(F.col(f"__new_{a}")))
                    .otherwise(F.col(a)).cast(state.schema[a].dataType).alias(a))
    cols.append(F.when(apply, new_seq).otherwise(F.col(state_seq)).alias(state_seq))
    cols.append(F.when(apply, new_op == "D").otherwise(F.coalesce(F.col("is_deleted"), F.lit(False))).alias("is_deleted"))
    return joined.select(*cols)


def current_records(state: DataFrame) -> DataFrame:
    return state.where(~F.col("is_deleted")).drop("is_deleted")


def version_history(
    records: DataFrame,
    changes: DataFrame,
    key: str,
    attributes: list[str],
    opened_at: Column,
    seq: str = "change_seq",
    op: str = "op",
    at: str = "changed_at",
) -> DataFrame:
    """Type 2 history: one row per version of each record, with its validity interval.

    Each opening-extract record opens version 1 at ``opened_at``.  In sequence order, an I or
    U closes the open version at its time and opens a new one with its image; a D closes the
    open version and opens none.  A version's end is therefore the time of the next change of
    its key, whatever that change is.  ``opened_by`` is the sequence number of the change that
    opened the version, NULL for one of the opening extract.
    """
    lo = changes.agg(F.min(seq)).first()[0]
    first_seq = (lo if lo is not None else 0) - 1
    opening = records.select(key, F.lit(first_seq).cast("bigint").alias(seq), F.lit("M").alias(op),
                             opened_at.alias(at), *attributes)
    events = opening.unionByName(changes.select(key, seq, op, at, *attributes))
    ordered = lead_and_ordinal(events, key, seq, [at], counted=F.col(op) != "D", ordinal_name="version")
    versions = ordered.where(F.col(op) != "D")
    return versions.select(
        key, "version", F.col(at).alias("valid_from"), F.col(f"next_{at}").alias("valid_to"),
        F.col(f"next_{at}").isNull().alias("is_current"), *attributes, F.when(F.col(op) != "M", F.col(seq)).alias("opened_by"))
