"""Identity resolution: group customer accounts that likely belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import is_anonymous
from orderloom.functions.text import empty_to_null, is_email, strip
from orderloom.model import Shop
from orderloom.operators.components import label_components
from orderloom.operators.rows import join_aggregate


def customer_identity_groups(shop: Shop) -> DataFrame:
    """Group accounts into connected components, matching on valid email or on name and registration date.

    Matching ignores case and surrounding whitespace. Each account is linked only to the smallest id with the same
    match key, so the number of edges grows linearly, not quadratically, with the accounts that share a key.
    """
    accounts = shop.customers.filter(~is_anonymous())
    email, name = (
        F.lower(strip(F.col(column))) for column in ("email", "customer_name")
    )
    match_keys = F.array(
        F.when(is_email(email), F.concat(F.lit("email "), email)),
        F.concat(
            F.col("registration_date").cast("string"), F.lit(" "), empty_to_null(name)
        ),
    )
    account_keys = accounts.select(
        "customer_id", F.explode(match_keys).alias("trait")
    ).dropna()
    shared_keys = (
        account_keys.groupBy("trait")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = join_aggregate(account_keys, shared_keys, "trait").select(
        "customer_id", "first_holder"
    )
    return label_components(accounts.select("customer_id"), edges).toDF(
        "customer_id", "group_id", "group_size"
    )
