"""Jobs for fraud investigators: histories of customers and terminals, leaks, and daily queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.context import broadcast_if_small, written
from riskweave.operators.history import DAY, between, with_totals_before
from riskweave.operators.splits import clock, usable_transactions
from riskweave.plans.evaluation import scored_outputs
from riskweave.sources.tables import load_table

SPANS = (1, 7, 30)  # days of history
LABEL_DELAY = 7  # days until a payment is known to be fraud or not
EXPOSURE_DAYS = 30  # how long before a first fraud the card data may have been taken
QUEUE_LENGTH = 10

HISTORY_COLUMNS = [
    name for d in SPANS for name in (f"customer_n_{d}d", f"customer_amount_{d}d", f"terminal_n_{d}d", f"terminal_fraud_{d}d")
]


def with_history(payments: DataFrame) -> DataFrame:
    """Add what was known before each payment: its customer's spending and its terminal's frauds.

    ``payments`` is a table that can be read again cheaply, with one row per transaction.
    Customers are described by the 1, 7 and 30 days before the payment, terminals by spans
    that end a week earlier, when labels are known.  Amounts are added up as decimals, so
    that one huge amount does not blur the means after it; an amount of 10^18 or more fails.
    """
    columns = payments.columns
    amount = F.when(~F.isnan("TX_AMOUNT"), F.col("TX_AMOUNT")).cast("decimal(28,10)")
    events = payments.withColumns({
        "_at": clock(F.col("TX_DATETIME")), "_n": F.lit(1), "_amount": amount,
        "_n_amount": amount.isNotNull().cast("int"), "_fraud": (F.col("TX_FRAUD") == 1).cast("int"),
    })
    customer, terminal, known = {}, {}, LABEL_DELAY * DAY
    for d in SPANS:
        paid = between("_n_amount", d * DAY, 0)
        customer[f"customer_n_{d}d"] = between("_n", d * DAY, 0)
        customer[f"customer_amount_{d}d"] = F.when(paid > 0, between("_amount", d * DAY, 0).cast("double") / paid)
        seen = between("_n", known + d * DAY, known)
        terminal[f"terminal_n_{d}d"] = seen
        terminal[f"terminal_fraud_{d}d"] = F.when(seen > 0, between("_fraud", known + d * DAY, known) / seen)

    rows = with_totals_before(events, events, "CUSTOMER_ID", "_at", ["_n", "_n_amount", "_amount"], [0, *[d * DAY for d in SPANS]])
    rows = rows.select(*events.columns, *[c.alias(name) for name, c in customer.items()])
    rows = with_totals_before(rows, events, "TERMINAL_ID", "_at", ["_n", "_fraud"], [known, *[known + d * DAY for d in SPANS]])
    return rows.select(*columns, *customer, *[c.alias(name) for name, c in terminal.items()])


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent spending of the customer and recent fraud rate of the terminal, as known before each payment."""
    payments = usable_transactions(load_table(spark, data_dir, "transactions"))
    columns = ["TRANSACTION_ID", "TX_DATETIME", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT", "TX_FRAUD"]
    return with_history(written(payments.select(*columns), "payments")).select("TRANSACTION_ID", *HISTORY_COLUMNS)


def point_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each terminal paid there in the 30 days before their first fraud.

    Terminals with a high share may have leaked card data.  A payment at the very
    second of the first fraud does not count, one exactly 30 days before does.
    """
    payments = load_table(spark, data_dir, "transactions").filter(
        F.col("TX_DATETIME").isNotNull() & F.col("TX_FRAUD").isNotNull() & F.col("CUSTOMER_ID").isNotNull()
    )
    # Copies of a row change neither a minimum nor a set of customers, so they need not be removed.
    first = payments.filter(F.col("TX_FRAUD") == 1).groupBy("CUSTOMER_ID").agg(F.min("TX_DATETIME").alias("first_fraud"))
    first = broadcast_if_small(written(first, "first-frauds"))
    when, since = F.col("TX_DATETIME"), F.col("first_fraud") - F.expr(f"INTERVAL {EXPOSURE_DAYS} DAY")
    exposed = F.coalesce((when >= since) & (when < F.col("first_fraud")), F.lit(False))
    visits = (
        payments.filter(F.col("TERMINAL_ID").isNotNull())
        .join(first, "CUSTOMER_ID", "left")
        .groupBy("TERMINAL_ID", "CUSTOMER_ID")
        .agg(F.max(exposed).alias("exposed"))
    )
    return visits.groupBy("TERMINAL_ID").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if("exposed").alias("n_exposed"),
        (F.count_if("exposed") / F.count(F.lit(1))).alias("exposed_share"),
    )


def daily_review_queue(spark: SparkSession, data_dir: str, k: int = QUEUE_LENGTH) -> DataFrame:
    """The ``k`` most suspicious customers of each day by each model, and whether they were defrauded.

    A customer's risk is the highest probability among the day's payments; equal risk
    goes to the lower customer id.  Spark keeps only ``k`` rows of a day in each task
    before it brings them together.
    """
    scores = scored_outputs(spark, data_dir).filter(F.col("split") == "drift")
    payments = (
        load_table(spark, data_dir, "transactions")
        .filter(F.col("CUSTOMER_ID").isNotNull() & F.col("TX_DATETIME").isNotNull())
        .select("TRANSACTION_ID", "CUSTOMER_ID", F.to_date("TX_DATETIME").alias("day"))
        .dropDuplicates(["TRANSACTION_ID"])
    )
    per_payment = scores.groupBy("run_id", "TRANSACTION_ID").agg(
        F.max("fraud_probability").alias("risk"), F.max(F.col("TX_FRAUD") == 1).alias("defrauded")
    )
    customers = per_payment.join(payments, "TRANSACTION_ID").groupBy("run_id", "day", "CUSTOMER_ID").agg(
        F.max("risk").alias("risk"), F.count(F.lit(1)).alias("n_transactions"), F.max("defrauded").alias("defrauded")
    )
    order = Window.partitionBy("run_id", "day").orderBy(F.desc("risk"), "CUSTOMER_ID")
    ranked = customers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("run_id", "day", "rank", "CUSTOMER_ID", "risk", "n_transactions", "defrauded")


HISTORY_FEATURES_SQL = """
WITH usable AS (
  SELECT DISTINCT TRANSACTION_ID, TX_DATETIME AS t, CUSTOMER_ID, TERMINAL_ID, TX_FRAUD,
         CASE WHEN NOT isnan(TX_AMOUNT) THEN TX_AMOUNT END AS amount
  FROM transactions WHERE TX_DATETIME IS NOT NULL AND TX_FRAUD IS NOT NULL
),
customer AS (
  SELECT u.TRANSACTION_ID,
         count(*) FILTER (WHERE p.t >= u.t - INTERVAL 1 DAY) AS customer_n_1d,
         avg(p.amount) FILTER (WHERE p.t >= u.t - INTERVAL 1 DAY) AS customer_amount_1d,
         count(*) FILTER (WHERE p.t >= u.t - INTERVAL 7 DAY) AS customer_n_7d,
         avg(p.amount) FILTER (WHERE p.t >= u.t - INTERVAL 7 DAY) AS customer_amount_7d,
         count(p.t) AS customer_n_30d, avg(p.amount) AS customer_amount_30d
  FROM usable u LEFT JOIN usable p ON p.CUSTOMER_ID = u.CUSTOMER_ID AND p.t < u.t AND p.t >= u.t - INTERVAL 30 DAY
  WHERE u.CUSTOMER_ID IS NOT NULL GROUP BY u.TRANSACTION_ID
),
terminal AS (
  SELECT u.TRANSACTION_ID,
         count(*) FILTER (WHERE p.t >= u.t - INTERVAL 8 DAY) AS terminal_n_1d,
         avg((p.TX_FRAUD = 1)::INT) FILTER (WHERE p.t >= u.t - INTERVAL 8 DAY) AS terminal_fraud_1d,
         count(*) FILTER (WHERE p.t >= u.t - INTERVAL 14 DAY) AS terminal_n_7d,
         avg((p.TX_FRAUD = 1)::INT) FILTER (WHERE p.t >= u.t - INTERVAL 14 DAY) AS terminal_fraud_7d,
         count(p.t) AS terminal_n_30d, avg((p.TX_FRAUD = 1)::INT) AS terminal_fraud_30d
  FROM usable u LEFT JOIN usable p
    ON p.TERMINAL_ID = u.TERMINAL_ID AND p.t < u.t - INTERVAL 7 DAY AND p.t >= u.t - INTERVAL 37 DAY
  WHERE u.TERMINAL_ID IS NOT NULL GROUP BY u.TRANSACTION_ID
)
SELECT * FROM (SELECT TRANSACTION_ID FROM usable) LEFT JOIN customer USING (TRANSACTION_ID) LEFT JOIN terminal USING (TRANSACTION_ID)
"""

POINT_OF_COMPROMISE_SQL = """
WITH usable AS (
  SELECT DISTINCT * FROM transactions WHERE TX_DATETIME IS NOT NULL AND TX_FRAUD IS NOT NULL AND CUSTOMER_ID IS NOT NULL
),
firsts AS (SELECT CUSTOMER_ID, min(TX_DATETIME) AS first_fraud FROM usable WHERE TX_FRAUD = 1 GROUP BY CUSTOMER_ID)
SELECT TERMINAL_ID, count(DISTINCT u.CUSTOMER_ID) AS n_customers,
       count(DISTINCT u.CUSTOMER_ID) FILTER (WHERE TX_DATETIME < first_fraud AND TX_DATETIME >= first_fraud - INTERVAL 30 DAY) AS n_exposed,
       n_exposed / n_customers AS exposed_share
FROM usable u LEFT JOIN firsts f ON f.CUSTOMER_ID = u.CUSTOMER_ID
WHERE TERMINAL_ID IS NOT NULL GROUP BY TERMINAL_ID
"""

DAILY_REVIEW_QUEUE_SQL = """
WITH scored AS (
  SELECT DISTINCT * FROM model_outputs
  WHERE split = 'drift' AND fraud_probability IS NOT NULL AND NOT isnan(fraud_probability)
),
payments AS (
  SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TX_DATETIME::DATE AS day FROM transactions
  WHERE CUSTOMER_ID IS NOT NULL AND TX_DATETIME IS NOT NULL
),
customers AS (
  SELECT run_id, day, CUSTOMER_ID, max(fraud_probability) AS risk,
         count(DISTINCT TRANSACTION_ID) AS n_transactions, bool_or(TX_FRAUD = 1) AS defrauded
  FROM scored JOIN payments USING (TRANSACTION_ID) GROUP BY run_id, day, CUSTOMER_ID
)
SELECT run_id, day, row_number() OVER (PARTITION BY run_id, day ORDER BY risk DESC, CUSTOMER_ID) AS rank,
       CUSTOMER_ID, risk, n_transactions, defrauded
FROM customers QUALIFY rank <= 10
"""
