"""Joins from sender accounts to their customers.

Both lookup tables grow with the customer base, so they are broadcast only when small enough. Where possible, jobs
pre-aggregate by sender before these joins and join customer details last. Jobs that need the customer on every
transaction use the `enrich_with_*` functions, which handle skew by spreading hot sender keys across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.bands import UNKNOWN_INCOME, income_band
from ledgerloom.operators.joins import fits_broadcast
from ledgerloom.operators.skew import lookup
from ledgerloom.schema import SENDER


def _select_owners(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("account_id").alias(SENDER), "customer_id")


def _select_customer_details(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("id").alias("customer_id"),
        "full_name",
        "customer_segment",
        income_band().alias("income_category"),
    )


def _join_owner_details(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join accounts to customer details with skew handling, since one `customer_id`, or null, can be a hot key."""
    return lookup(
        _select_owners(accounts), _select_customer_details(customers), ["customer_id"]
    )


def with_owner(per_sender: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the sender's `customer_id`, or null if the account is unknown or has no owner."""
    return per_sender.join(_select_owners(accounts), SENDER, "left")


def inner_join_owner(per_sender: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the sender's `customer_id`, dropping rows that have none."""
    return with_owner(per_sender, accounts).filter(F.col("customer_id").isNotNull())


def with_customer_details(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `full_name`, `customer_segment` and `income_category`. Unmatched rows keep their `customer_id`."""
    return per_customer.join(
        _select_customer_details(customers), "customer_id", "left"
    ).fillna({"income_category": UNKNOWN_INCOME})


def with_segment(
    per_sender: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add the account owner's `customer_segment`, or null if no customer matches."""
    return per_sender.join(
        _join_owner_details(accounts, customers).select(SENDER, "customer_segment"),
        SENDER,
        "left",
    )


def enrich_with_owner(
    transactions: DataFrame, accounts: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Add the sender's `customer_id` to each transaction using a skew-aware join. See `lookup` for `sample`."""
    return lookup(transactions, _select_owners(accounts), [SENDER], sample=sample)


def enrich_with_customer(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add `customer_id` and customer details to each transaction, shuffling the transactions at most once."""
    if fits_broadcast(customers):
        return with_customer_details(
            enrich_with_owner(transactions, accounts), F.broadcast(customers)
        )
    owner_details = _join_owner_details(accounts, customers)
    return lookup(transactions, owner_details, [SENDER]).fillna(
        {"income_category": UNKNOWN_INCOME}
    )


def filter_owned_transactions(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Keep transactions whose sender account has an owner, so downstream reports have no group with a null ID."""
    owned_accounts = _select_owners(accounts).filter(F.col("customer_id").isNotNull())
    return lookup(transactions, owned_accounts, [SENDER], "left_semi").select(
        transactions.columns
    )
