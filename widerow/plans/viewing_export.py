"""Plays for outside researchers: pseudonyms for accounts, and no traits that only few accounts share.

An account's pseudonym is a keyed hash (HMAC-SHA-256) of its id, so it cannot be worked out or checked without the secret, and another secret gives unrelated
pseudonyms. The secret travels inside the hashing function, never as a value of the query plan, which Spark would write to its logs.

The group of an account is its country, gender and decade of birth. In groups of fewer than ``LEAST_ACCOUNTS`` accounts these traits are
blanked, and if all blanked accounts together are fewer than that, their plays are left out.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widerow.sources.scratch import stored

LEAST_ACCOUNTS = 10
TRAITS = ["country", "gender", "birth_decade"]
EXPORTED = ["viewer", "play_date", "minutes", "media_id", "primaryTitle", "device_type", *TRAITS]


def pseudonymous_plays(table: DataFrame, secret: bytes, least_accounts: int = LEAST_ACCOUNTS) -> DataFrame:
    """The plays of a published viewing table as ``EXPORTED`` columns; plays without an account are left out."""
    if not secret:
        raise ValueError("the secret is empty")

    @F.pandas_udf("string")
    def pseudonym(user_ids: pd.Series) -> pd.Series:
        return user_ids.map(lambda user_id: hmac.new(secret, user_id.encode(), hashlib.sha256).hexdigest())

    rows = table.where(F.col("user_id") != "").withColumn("birth_decade", (F.floor(F.col("birth_year") / 10) * 10).cast("int"))
    accounts = stored(rows.select("user_id", *TRAITS).distinct(), "account-traits")
    same_group = [F.col(f"a.{t}").eqNullSafe(F.col(f"g.{t}")) for t in TRAITS]
    small = accounts.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") < least_accounts)
    blanked = stored(accounts.alias("a").join(small.alias("g"), same_group, "left_semi").select("user_id").distinct(), "blanked-accounts")
    if blanked.count() < least_accounts:
        rows = rows.join(blanked, "user_id", "left_anti")
    else:
        marked = rows.join(blanked.withColumn("blank", F.lit(True)), "user_id", "left")
        rows = marked.withColumns({t: F.when(F.col("blank").isNull(), F.col(t)) for t in TRAITS})
    return rows.withColumn("viewer", pseudonym("user_id")).select(*EXPORTED)


def export_plays(table: DataFrame, secret: bytes, output_path: str) -> None:
    """Write the pseudonymous plays of a viewing table as Parquet into the new folder ``output_path``."""
    pseudonymous_plays(table, secret).write.parquet(output_path)
