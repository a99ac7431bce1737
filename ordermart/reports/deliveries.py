"""Analyze slow and late deliveries by distance, responsible party (seller or carrier) and purchase day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.geography import distance_km
from ordermart.functions.report_columns import weekday_number
from ordermart.functions.statistics import Z_95_PERCENT
from ordermart.model.facts import get_fact_rows
from ordermart.model.star import FACT_ORDERS, StarSchema
from ordermart.operators.joins import lookup
from ordermart.operators.reshape import with_optimizer_barrier
from ordermart.reports.findings import group_overall_and_by_state
from ordermart.sources.table_sets import Tables
from ordermart.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, SELLERS

DISTANCE_BUCKET_KM = 250

# Friday and Saturday: orders placed on these days are not processed until the next working week.
WEEKEND_PURCHASE_DAYS = (5, 6)


def delivery_by_distance(
    clean_tables: Tables, locations: DataFrame, bucket_km: int = DISTANCE_BUCKET_KM
) -> DataFrame:
    """Return mean distance, freight and delivery time by distance bucket, using the `zip_locations` coordinates.

    A shipment consists of all lines with the same order and seller. Shipments with no seller or customer
    location fall into a null bucket.
    """

    def join_coordinates(df: DataFrame, role: str) -> DataFrame:
        geocoded = lookup(
            df, locations, {f"{role}_zip_code_prefix": "zip_code_prefix"}, "inner"
        )
        return geocoded.select(
            f"{role}_id", F.struct("latitude", "longitude").alias(f"{role}_place")
        )

    total_freight = money.total("freight_value")
    shipments = (
        clean_tables[ORDER_ITEMS]
        .groupBy("order_id", "seller_id")
        .agg(total_freight.alias("freight_value"))
    )
    orders = lookup(
        clean_tables[ORDERS],
        join_coordinates(clean_tables[CUSTOMERS], "customer"),
        "customer_id",
    )
    routes = lookup(
        lookup(
            shipments, join_coordinates(clean_tables[SELLERS], "seller"), "seller_id"
        ),
        orders,
        "order_id",
        "inner",
    )
    return (
        routes.withColumn("km", distance_km("seller_place", "customer_place"))
        .groupBy(
            (F.floor(F.col("km") / bucket_km) * bucket_km)
            .cast("int")
            .alias("band_start_km")
        )
        .agg(
            F.count("*").alias("shipment_count"),
            F.avg("km").alias("avg_distance_km"),
            F.try_divide(total_freight, F.count("freight_value")).alias(
                "avg_freight_value"
            ),
            F.avg("delivery_time_days").alias("avg_delivery_days"),
        )
    )


def late_delivery_causes(clean_tables: Tables) -> DataFrame:
    """Count orders delivered after the estimated date, by customer state and cause.

    A delay is attributed to the seller if the carrier received the parcel after the order's earliest shipping
    deadline, and to the carrier otherwise. If either timestamp is null, the delay is counted as unexplained.
    """
    delivered_at, estimated_at = (
        F.col(name)
        for name in ("order_delivered_customer_date", "order_estimated_delivery_date")
    )
    days_late = with_optimizer_barrier(
        {"days_late": F.datediff(delivered_at.cast("date"), estimated_at.cast("date"))}
    )
    orders = clean_tables[ORDERS].select(
        "order_id", "customer_id", "order_delivered_carrier_date", days_late
    )
    deadlines = (
        clean_tables[ORDER_ITEMS]
        .groupBy("order_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
    )
    deliveries = orders.filter(F.isnotnull("days_late")).join(
        deadlines, "order_id", "left"
    )
    deliveries = deliveries.withColumn(
        "missed", F.col("order_delivered_carrier_date") > F.col("deadline")
    )
    is_late = F.col("days_late") > 0
    missed_deadline = F.col("missed")
    return (
        lookup(deliveries, clean_tables[CUSTOMERS], "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(is_late).alias("late_orders"),
            (F.count_if(is_late) / F.count("*")).alias("late_rate"),
            F.avg(F.when(is_late, F.col("days_late"))).alias("avg_days_late"),
            F.count_if(is_late & missed_deadline).alias("seller_late_orders"),
            F.count_if(is_late & ~missed_deadline).alias("carrier_late_orders"),
            F.count_if(is_late & missed_deadline.isNull()).alias(
                "unexplained_late_orders"
            ),
        )
    )


def weekend_delay_test(star: StarSchema, z_critical: float = Z_95_PERCENT) -> DataFrame:
    """Test whether weekend purchases have a longer mean delivery time than other orders, overall and by state.

    The difference is significant if it exceeds `z_critical` standard errors. Equal variances are not assumed.
    `weekend_slower` is null if either group has fewer than two orders.
    """
    orders = get_fact_rows(star, FACT_ORDERS, ["customer_state"]).filter(
        F.isnotnull("delivery_time_days")
    )
    is_weekend = weekday_number("order_date_key").isin(*WEEKEND_PURCHASE_DAYS)
    weekend_times, other_times = (
        F.when(condition, F.col("delivery_time_days"))
        for condition in (is_weekend, ~is_weekend)
    )
    mean_difference = F.avg(weekend_times) - F.avg(other_times)
    standard_error = F.sqrt(
        sum(
            F.try_divide(F.var_samp(times), F.count(times))
            for times in (weekend_times, other_times)
        )
    )
    return group_overall_and_by_state(orders).agg(
        F.count(weekend_times).alias("weekend_orders"),
        F.count(other_times).alias("other_orders"),
        mean_difference.alias("difference_days"),
        standard_error.alias("standard_error"),
        (mean_difference > z_critical * standard_error).alias("weekend_slower"),
    )
