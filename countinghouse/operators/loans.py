"""Loan portfolio reports: totals, borrower segments and arrears."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse import labels
from countinghouse.functions.aggregates import top_label_by_weight, total
from countinghouse.functions.arithmetic import safe_divide
from countinghouse.functions.dates import month_index, month_start
from countinghouse.functions.entries import is_withdrawal, latest_date
from countinghouse.operators.accounts import get_account_owners
from countinghouse.operators.demographics import age_band
from countinghouse.operators.joins import (
    count_copies,
    lookup_join,
    union_by_name,
    filter_not_null,
)
from countinghouse.operators.sizing import estimate_task_count
from countinghouse.sources.scratch import materialize_and_measure


def is_bad_loan() -> Column:
    return F.col("status").isin(*labels.BAD_LOAN_STATUSES)


def loan_portfolio(
    entry_counts: DataFrame, loans: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Sum loan amounts by bank, loan month, account type and status, weighted by account activity.

    `entry_counts` holds the number of `entries` per account and bank. A loan is counted once per
    entry, so a loan of 1,000 with three entries contributes 3,000. To count each loan once, use
    `summarize_loans_by_segment`.
    """
    account_types = count_copies(accounts, "account_id", "account_type")
    weights = entry_counts.join(account_types, "account_id").withColumn(
        "weight", F.col("entries") * F.col("copies")
    )
    return (
        loans.groupBy(
            "account_id",
            F.year("date").alias("loan_year"),
            F.month("date").alias("loan_month"),
            F.col("status").alias("loan_status"),
        )
        .agg(F.sum("amount").alias("amount"))
        .join(weights, "account_id")
        .groupBy("bank", "loan_year", "loan_month", "account_type", "loan_status")
        .agg(F.sum(F.col("amount") * F.col("weight")).alias("loan_aggregate"))
    )


def sum_loans_per_account(loans: DataFrame) -> DataFrame:
    """Deduplicate loans and return each account's total `loan_amount` and `bad_loan_amount`."""
    return (
        loans.distinct()
        .groupBy("account_id")
        .agg(
            F.sum("amount").alias("loan_amount"),
            F.sum(F.when(is_bad_loan(), F.col("amount"))).alias("bad_loan_amount"),
        )
    )


def summarize_loans_by_segment(
    loans: DataFrame, links: DataFrame, clients: DataFrame, districts: DataFrame
) -> DataFrame:
    """Aggregate loans and bad loans by the borrower's region, sex and age band at origination.

    The borrower is the account's known owner with the lowest ID. Each distinct loan counts once.
    """
    regions = districts.select(F.col("district_code").alias("district_id"), "region")
    borrower_struct = F.struct("client_id", "sex", "birth_date", "district_id")
    borrowers = (
        lookup_join(get_account_owners(links), clients.distinct(), ["client_id"])
        .groupBy("account_id")
        .agg(F.min(borrower_struct).alias("borrower"))
        .select("account_id", "borrower.*")
    )
    borrowers = lookup_join(borrowers, regions, ["district_id"], "left")
    return (
        lookup_join(loans.distinct(), borrowers, ["account_id"], "left")
        .groupBy("region", "sex", age_band(F.year("date")))
        .agg(
            F.count("*").alias("loan_count"),
            total("amount").alias("loan_amount"),
            F.count_if(is_bad_loan()).alias("bad_count"),
            total(F.when(is_bad_loan(), F.col("amount"))).alias("bad_amount"),
        )
    )


def summarize_loans_by_purpose(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate loans by status and the account's top spending purpose, excluding loan payments."""
    purpose = F.col("purpose")
    main_purposes = (
        filter_not_null(ledger, "amount")
        .filter(
            is_withdrawal() & (F.trim(purpose) != "") & (purpose != labels.LOAN_PAYMENT)
        )
        .groupBy("account_id", "purpose")
        .agg(F.sum(F.col("amount").cast("decimal(19,0)")).alias("spent"))
        .groupBy("account_id")
        .agg(top_label_by_weight("purpose", "spent").alias("main_purpose"))
    )
    return (
        lookup_join(loans.distinct(), main_purposes, ["account_id"], "left")
        .groupBy("main_purpose", F.col("status").alias("loan_status"))
        .agg(F.count("*").alias("loan_count"), total("amount").alias("loan_amount"))
    )


def compute_loan_arrears(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each account's amount due, amount paid and arrears as of the latest ledger month.

    Instalments are due monthly from the month after origination. Duplicate payments count once.
    """
    instalments_due = F.least(F.greatest("elapsed", F.lit(0)), F.col("duration"))
    amounts_due = (
        _get_scheduled_loans(loans, ledger)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum(instalments_due * F.col("payments")).alias("amount_due"),
        )
    )
    amounts_paid = (
        _get_loan_payments(ledger)
        .groupBy("account_id")
        .agg(F.sum("amount").alias("amount_paid"))
    )
    return (
        amounts_due.join(amounts_paid, "account_id", "left")
        .withColumn("amount_paid", F.zeroifnull("amount_paid"))
        .withColumn(
            "arrears", F.greatest(F.col("amount_due") - F.col("amount_paid"), F.lit(0))
        )
    )


def compute_vintage_arrears(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute month-end arrears for each monthly loan vintage, through the latest ledger month.

    Instalments are due as in `compute_loan_arrears`. Each month, an account's cumulative payments
    are reallocated to its amounts due, oldest loan first. Allocation runs across vintages and then
    within each vintage, so no single task has to process all of an account's loans.

    Loans are exploded to one row per month, so the task count is based on the exploded row count.
    """
    loans = _get_scheduled_loans(loans, ledger).filter(
        (F.col("payments") > 0) & (F.col("elapsed") >= 0)
    )
    loans, loan_month_count = materialize_and_measure(
        loans, "scheduled-loans", F.sum(F.col("elapsed") + 1)
    )
    num_tasks = estimate_task_count(loans.sparkSession, loan_month_count)
    loan_months = (
        loans.repartition(num_tasks)
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), "elapsed")))
        .withColumn("vintage_month", month_start("date"))
        .withColumn("month", month_index("date") + F.col("months_since"))
        .withColumn("due", F.col("payments") * F.least("months_since", "duration"))
    )
    payments = _get_loan_payments(filter_not_null(ledger, "account_id", "date")).select(
        "account_id", month_index("date").alias("month"), F.col("amount").alias("paid")
    )
    cohort_keys = ["account_id", "month", "vintage_month"]
    account_window = Window.partitionBy("account_id").orderBy("month")
    cumulative_paid = F.greatest(F.sum("paid").over(account_window), F.lit(0))
    cumulative_due = F.sum("due").over(
        Window.partitionBy("account_id", "month").orderBy("vintage_month")
    )
    vintage_coverage = (
        union_by_name([loan_months.select(*cohort_keys, "due"), payments])
        .groupBy(cohort_keys)
        .agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"))
        .repartition(num_tasks, "account_id")
        .select(
            *cohort_keys,
            (cumulative_paid - cumulative_due + F.col("due")).alias("cover")
        )
        .repartition(num_tasks, *cohort_keys)
    )
    allocation_window = Window.partitionBy(cohort_keys).orderBy(
        "date", F.asc_nulls_last("loan_id"), "duration", "payments"
    )
    shortfall = F.greatest(
        F.sum("due").over(allocation_window) - F.col("cover"), F.lit(0)
    )
    # Force a sort-merge join: Spark estimates the exploded size from the small loan files and
    # would otherwise broadcast all of the monthly rows.
    return (
        loan_months.repartition(num_tasks, *cohort_keys)
        .join(vintage_coverage.hint("merge"), cohort_keys)
        .withColumn("arrears", F.least("due", shortfall))
        .groupBy("vintage_month", "months_since")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("due").alias("amount_due"),
            F.sum("arrears").alias("arrears"),
            F.count_if(F.col("arrears") > 0).alias("loans_in_arrears"),
        )
        .withColumn("arrears_rate", safe_divide(F.col("arrears"), F.col("amount_due")))
    )


def _get_scheduled_loans(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return distinct loans with valid terms, adding months `elapsed` to the latest ledger date."""
    required_cols = ("account_id", "date", "duration", "payments")
    return (
        filter_not_null(loans, *required_cols)
        .filter(F.col("duration") > 0)
        .select("loan_id", *required_cols)
        .distinct()
        .withColumn("reporting_day", latest_date(ledger))
        .filter(F.col("reporting_day").isNotNull())
        .withColumn("elapsed", month_index("reporting_day") - month_index("date"))
    )


def _get_loan_payments(ledger: DataFrame) -> DataFrame:
    return ledger.filter(
        is_withdrawal() & (F.col("purpose") == labels.LOAN_PAYMENT)
    ).distinct()
