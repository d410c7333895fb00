"""Prescription volumes, split into new prescriptions and refills to separate new-patient growth from continued use."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month, row_number, year

from rxtally.functions.numbers import percent_of

DRUG_KEYS = ("drug_class", "drug_name")
MONTH_KEYS = ("year", "month")


def prescription_metrics(prescriptions: DataFrame) -> DataFrame:
    """Compute `total_rx`, `patients`, `new_rx`, `refill_rx` and within-class `market_share_pct` per drug and month.

    Each row (`patient_id`, `drug_class`, `drug_name`, `date`) is a prescription; rows with a null in any of these are
    dropped. A patient's first prescription of a drug across the entire input is new, and the rest are refills.

    Prescriptions are pre-aggregated by patient, drug and month, which also deduplicates patients. Windows therefore
    operate on monthly aggregates, however many prescriptions a patient or drug has.
    """
    valid_rx = prescriptions.select("patient_id", *DRUG_KEYS, "date").dropna()
    monthly_counts = valid_rx.groupBy(
        "patient_id",
        *DRUG_KEYS,
        year("date").alias("year"),
        month("date").alias("month")
    ).count()
    is_first_month = (
        row_number().over(
            Window.partitionBy("patient_id", *DRUG_KEYS).orderBy(*MONTH_KEYS)
        )
        == 1
    )
    total_rx = col("total_rx")
    class_window = Window.partitionBy("drug_class", *MONTH_KEYS)
    return (
        monthly_counts.withColumn("is_first", is_first_month)
        .groupBy(*DRUG_KEYS, *MONTH_KEYS)
        .agg(
            F.sum("count").alias("total_rx"),
            count("*").alias("patients"),
            count_if("is_first").alias("new_rx"),
        )
        .withColumn("refill_rx", total_rx - col("new_rx"))
        .withColumn(
            "market_share_pct", percent_of(total_rx, F.sum(total_rx).over(class_window))
        )
    )
