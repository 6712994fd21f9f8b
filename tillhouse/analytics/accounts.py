"""Entity resolution: link accounts that share personal details or an address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.plans.reports import RevenueBasis, line_totals
from tillhouse.storage.scratch import materialize

# Two accounts are linked if they match on all columns of any one of these keys.
IDENTITY_KEYS = (("first_name", "last_name", "age"), ("street", "city", "postal_code"))


def build_account_links(users: DataFrame) -> DataFrame:
    """Link accounts sharing an identity key to their minimum user_id, so n matches produce n edges, not n^2."""
    identities = F.array(
        *(
            F.array(*(normalize_text(F.col(name).cast("string")) for name in key))
            for key in IDENTITY_KEYS
        )
    )
    user_identities = users.select(
        "user_id", F.posexplode(identities).alias("kind", "identity")
    ).filter(F.forall("identity", lambda value: value.isNotNull()))
    shared_identities = (
        user_identities.groupBy("kind", "identity")
        .agg(
            F.min("user_id").alias("first_account"),
            F.max("user_id").alias("last_account"),
        )
        .filter(F.col("first_account") < F.col("last_account"))
    )
    return lookup(
        user_identities, shared_identities, ["kind", "identity"], "inner"
    ).select("user_id", "first_account")


def group_linked_accounts(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each user's connected component of linked accounts: its minimum user_id, size and line revenue."""
    components = connected_components(build_account_links(users)).withColumnRenamed(
        "node", "user_id"
    )
    members = materialize(
        users.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(line_totals(lines, "user_id", RevenueBasis.LINE), "user_id", "left")
        .select(
            "user_id", F.coalesce("component", "user_id").alias("group_id"), "amount"
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.zeroifnull(F.sum("amount")).cast("double").alias("group_revenue"),
    )
    return lookup(members, groups, "group_id").select(
        "user_id", "group_id", "group_size", "group_revenue"
    )
