"""Explainable anomaly scoring and ranking of organisations.

Scoring is unsupervised because there is no labelled fraud data. Each signal is 0 for normal
behaviour and increases with risk. The surprisal of a value is its negative log tail probability:
-ln of the fraction of organisations with a value at least as high. The score is the sum of the
surprisals, so signals need no scaling or weights (based on ECOD; Li et al., 2022).
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    log,
    sort_array,
    struct,
    trim,
    when,
)

from amparo.functions.contacts import (
    classify_email,
    normalize_phone,
    normalize_state_code,
)
from amparo.operators.lookup import lookup_join
from amparo.operators.running import Measure, with_global_rank, with_running_aggregates
from amparo.plans.matching.ongs import extract_ong_contacts
from amparo.plans.security.audits import find_id_guessing_devices, get_attempted_logins
from amparo.plans.writes.deletes import with_target
from amparo.sources.tables import DataDir, read_tables
from amparo.sources.workspace import stage

ASPECTS = ("contacts", "amounts", "logins", "deletes")
MAX_REASONS = 3

# Report a signal as a reason if fewer than 10% of organisations have a value at least as high.
MIN_REASON_SURPRISAL = math.log(10)

# Pseudocount added to rate denominators, so small samples (e.g. 1 of 1) do not give extreme rates.
RATE_SMOOTHING = 5


def _smoothed_rate(condition: Column) -> Column:
    return count_if(condition) / (count("*") + RATE_SMOOTHING)


def _aggregate_signals(
    aspect: str, df: DataFrame, owner_col: str, **signals: Column
) -> DataFrame:
    """Aggregate by ``owner_col`` and unpivot to one row per ``signal``, with its ``strength``."""
    return (
        df.groupBy(col(owner_col).alias("ong_id"))
        .agg(*[signal.cast("double").alias(name) for name, signal in signals.items()])
        .unpivot("ong_id", list(signals), "signal", "strength")
        .withColumn("aspect", lit(aspect))
    )


def compute_contact_signals(ongs: DataFrame) -> DataFrame:
    invalid_flags = [
        trim("name") == "",
        classify_email(trim("email")) != "valid",
        normalize_phone(col("whatsapp")).isNull(),
        trim("city") == "",
        ~normalize_state_code(col("uf")).rlike(r"\A[A-Z]{2}\z"),
    ]
    n_invalid = F.max(sum(flag.cast("int") for flag in invalid_flags))
    contacts = extract_ong_contacts(ongs)
    shared_contacts = contacts.groupBy("contact").count().filter("count > 1")
    owners = lookup_join(contacts, shared_contacts, "contact", spread_by="id")
    return _aggregate_signals(
        "contacts", ongs, "id", unusable_details=n_invalid
    ).unionByName(
        _aggregate_signals(
            "contacts", owners, "id", contact_shared_with_others=F.max("count") - 1
        )
    )


def compute_amount_signals(incidents: DataFrame) -> DataFrame:
    return _aggregate_signals(
        "amounts",
        incidents,
        "ong_id",
        high_amount=F.max("value"),
        amounts_not_positive=_smoothed_rate(col("value") <= 0),
    )


def compute_login_signals(logins: DataFrame, ongs: DataFrame) -> DataFrame:
    attempts = get_attempted_logins(logins, ongs)
    valid_logins = attempts.filter("registered")
    guessing_devices = find_id_guessing_devices(attempts).withColumn(
        "guesses", lit(True)
    )
    devices = (
        valid_logins.groupBy("device").count().join(guessing_devices, "device", "left")
    )
    return _aggregate_signals(
        "logins",
        lookup_join(valid_logins, devices, "device", spread_by="login"),
        "login",
        device_shared_with_others=F.max("count") - 1,
        used_by_guessing_device=count_if("guesses"),
    )


def compute_delete_signals(deletes: DataFrame, incidents: DataFrame) -> DataFrame:
    return _aggregate_signals(
        "deletes",
        with_target(deletes.distinct(), incidents),
        "caller",
        deletes_cases_of_others=_smoothed_rate(col("owner") != col("caller")),
        deletes_unknown_cases=_smoothed_rate(isnull("owner")),
    )


def with_surprisal(signals: DataFrame, population_size: int) -> DataFrame:
    """Add each signal's surprisal as ``surprise``, using the exact distribution of ``strength``."""
    histogram = signals.groupBy("signal", "strength").count()
    measures = {"at_least": Measure(F.sum, col("count"))}
    surprisals = with_running_aggregates(
        histogram, measures, ["strength"], ["signal"], descending=True
    ).select(
        "signal",
        "strength",
        log(population_size / col("at_least")).cast("decimal(9,4)").alias("surprise"),
    )
    return lookup_join(signals, surprisals, ["signal", "strength"], spread_by="ong_id")


def score_suspicious_ongs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank organisations by anomalies in their contacts, amounts, logins and deletes.

    Each organisation gets a total ``score``, a subscore for each of the four aspects, its top
    contributing signals as ``reasons``, and a ``suspicion_rank`` (1 is the most anomalous).
    """
    ongs, incidents, logins, deletes = read_tables(
        spark, data_dir, "ongs", "incidents", "logins", "delete_requests"
    )
    names = ongs.select(col("id").alias("ong_id"), "name")
    signal_dfs = [
        compute_contact_signals(ongs),
        compute_amount_signals(incidents),
        compute_login_signals(logins, ongs),
        compute_delete_signals(deletes, incidents),
    ]
    signals = stage(
        reduce(DataFrame.unionByName, signal_dfs)
        .filter("strength > 0")
        .join(names, "ong_id", "left_semi")
    )
    scores = {"score": F.sum("surprise")} | {
        f"{aspect}_score": F.sum(when(col("aspect") == aspect, col("surprise")))
        for aspect in ASPECTS
    }
    reason = when(col("surprise") > MIN_REASON_SURPRISAL, struct("surprise", "signal"))
    ranked_reasons = sort_array(collect_list(reason), False)["signal"]
    scored = (
        with_surprisal(signals, ongs.count())
        .filter("surprise > 0")
        .groupBy("ong_id")
        .agg(
            *[score.cast("double").alias(name) for name, score in scores.items()],
            array_join(F.slice(ranked_reasons, 1, MAX_REASONS), ",").alias("reasons"),
        )
    )
    all_ongs = (
        names.join(scored, "ong_id", "left")
        .fillna(0, list(scores))
        .fillna("", ["reasons"])
    )
    return with_global_rank(
        stage(all_ongs), "suspicion_rank", "score", spread_by="ong_id"
    )
