"""Tests for model quality on held-out data and for behaviour with minimal training data."""

import math
from collections import Counter
from decimal import Decimal
from functools import partial
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from amparo.plans.feed.sql import INCIDENT_FEED
from amparo.plans.learning.amounts import suggest_amount
from amparo.plans.learning.models import case_tokens, load_model
from amparo.plans.learning.themes import incident_themes, with_theme
from amparo.plans.learning.traffic import forecast_feed_traffic
from amparo.plans.learning.withdrawals import predict_withdrawal
from amparo.plans.security.suspicion import score_suspicious_ongs
from amparo.session import concurrently
from amparo.sources.outputs import Output
from amparo.sources.tables import read_table
from tests.support.tables import at, to_multiset, collect_rows, write_tables


def quality(spark, output_dir):
    return Output(spark, output_dir).latest().read("quality").first()


def test_suggested_amounts_outperform_median_baseline(spark, medium_dir, out):
    predictions_pdf = (
        suggest_amount(spark, medium_dir, out).toPandas().astype({"value": float})
    )
    test_pdf, train_pdf = (
        predictions_pdf[
            (predictions_pdf.held_out == is_test) & (predictions_pdf.value > 0)
        ]
        for is_test in (True, False)
    )
    error = np.log(test_pdf.suggested_value / test_pdf.value).abs().mean()
    baseline_error = np.log(train_pdf.value.median() / test_pdf.value).abs().mean()
    assert error <= 0.5 * baseline_error
    assert quality(spark, out) == pytest.approx(
        (len(test_pdf), error, baseline_error), rel=0.01
    )


def test_held_out_amounts_do_not_leak_into_suggestions(
    spark, awkward, awkward_dir, tmp_path
):
    modified_rows = [
        (
            incident_id,
            title,
            description,
            Decimal(77) if incident_id % 5 == 0 else value,
            owner,
        )
        for incident_id, title, description, value, owner in awkward["incidents"]
    ]
    original_preds, modified_preds = (
        dict(
            collect_rows(
                suggest_amount(spark, data_dir).select("id", "suggested_value")
            )
        )
        for data_dir in (awkward_dir, write_tables(tmp_path, incidents=modified_rows))
    )
    assert original_preds == pytest.approx(modified_preds)
    assert all(0 < amount < math.inf for amount in original_preds.values())
    distinct_texts = {row[1:3] for row in modified_rows}
    assert len({(*row[1:3], original_preds[row[0]]) for row in modified_rows}) == len(
        distinct_texts
    )


def test_withdrawal_scores_meet_auc_threshold_and_are_calibrated(
    spark, medium_dir, out
):
    test_pdf = predict_withdrawal(spark, medium_dir, out).where("held_out").toPandas()
    pos_scores, neg_scores = (
        test_pdf.score[test_pdf.withdrawn == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.72
    assert test_pdf.score.mean() == pytest.approx(test_pdf.withdrawn.mean(), abs=0.03)
    assert quality(spark, out).auc == pytest.approx(auc)


def test_held_out_deletes_do_not_leak_into_scores(
    spark, awkward, awkward_dir, tmp_path
):
    train_deletes = [row for row in awkward["delete_requests"] if (row[-1] or 0) % 5]
    filtered_dir = write_tables(
        tmp_path, incidents=awkward["incidents"], delete_requests=train_deletes
    )
    original_preds, filtered_preds = (
        sorted(collect_rows(predict_withdrawal(spark, data_dir)))
        for data_dir in (awkward_dir, filtered_dir)
    )
    assert [row[-1] for row in original_preds] == pytest.approx(
        [row[-1] for row in filtered_preds]
    )
    delete_keys = {
        (target, caller) for *_, caller, target in awkward["delete_requests"]
    }
    labels = [
        (n, n % 5 == 0, (n, owner) in delete_keys)
        for n, *_, owner in awkward["incidents"]
    ]
    assert [row[:3] for row in original_preds] == sorted(labels)


@pytest.mark.parametrize("ids", [[5, 10], [1, 5], [1, 2, 3, 5]])
@pytest.mark.parametrize("title", ["", "same words"])
def test_models_handle_minimal_training_data(spark, tmp_path, ids, title):
    data_dir = write_tables(
        tmp_path, incidents=[(n, title, "", Decimal(20), "owner") for n in ids]
    )
    jobs = (suggest_amount, predict_withdrawal, incident_themes)
    amounts_df, scores_df, themes_df = concurrently(
        spark, *[partial(job, spark, data_dir) for job in jobs]
    )
    suggested = [row.suggested_value for row in amounts_df.collect()]
    assert suggested == pytest.approx([20 if 1 in ids else 1] * len(ids))
    assert scores_df.where("score BETWEEN 0 AND 0.5").count() == len(ids)
    assert len({row.theme for row in themes_df.collect()}) == 1


def test_rare_short_token_and_trailing_number_affect_predictions(spark, tmp_path):
    def make_incident_fields(incident_id):
        if incident_id % 601 == 0:
            return "Ajuda", "precisamos de TV", Decimal(5000)
        quantity = 10 ** (7 + incident_id % 3) + incident_id
        return (
            "Ajuda",
            f"há 2 anos precisamos de {quantity}",
            Decimal(quantity // 10**6),
        )

    data_dir = write_tables(
        tmp_path,
        incidents=[
            (incident_id, *make_incident_fields(incident_id), "owner")
            for incident_id in range(12_000)
        ],
        delete_requests=[
            (incident_id, at(), "owner", incident_id)
            for incident_id in range(0, 12_000, 601)
        ],
    )
    amounts = dict(
        collect_rows(suggest_amount(spark, data_dir).select("id", "suggested_value"))
    )
    assert amounts[0] > 2000
    assert [amounts[n] for n in (15, 10, 5)] == pytest.approx([10, 100, 1000], rel=0.1)
    scores = dict(
        collect_rows(predict_withdrawal(spark, data_dir).select("id", "score"))
    )
    assert scores[0] > 3 * scores[5]


def test_forecast_outperforms_mean_baseline(spark, samples, out):
    forecast_pdf = forecast_feed_traffic(spark, str(samples / "sf0.1"), out).toPandas()
    error, baseline_error = quality(spark, out)
    assert error == pytest.approx(
        (forecast_pdf.forecast - forecast_pdf.actual).abs().mean()
    )
    # Traffic is bursty: even a model fitted to the test week has over half the baseline error.
    assert error <= 0.75 * baseline_error


def test_forecast_covers_last_week_without_data_leakage(spark, tmp_path):
    times = [at(days=day, hours=9) for day in range(14)] + [at(days=20, hours=3)] * 50
    reads = [
        (seq, time, None, "incidents", None, "NaN") for seq, time in enumerate(times)
    ]
    non_feed_read = (-1, at(days=99), None, "ongs", None, None)
    data_dir = write_tables(tmp_path, read_requests=[*reads, *reads, non_feed_read])
    assert sorted(collect_rows(forecast_feed_traffic(spark, data_dir))) == [
        (
            at(days=14, hours=hour),
            50 * (hour == 6 * 24 + 3),
            pytest.approx(float(hour % 24 == 9)),
        )
        for hour in range(168)
    ]


def test_forecast_falls_back_to_average_for_unseen_weekday(spark, tmp_path):
    reads = [(day, at(days=day), None, "incidents", None, None) for day in (0, 7)]
    forecast_df = forecast_feed_traffic(
        spark, write_tables(tmp_path, read_requests=reads)
    )
    assert sum(row.forecast for row in forecast_df.collect()) == pytest.approx(7)


def test_forecast_without_history_is_zero(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, read_requests=[(1, at(), None, "incidents", None, None)]
    )
    assert to_multiset(
        forecast_feed_traffic(spark, data_dir).select("forecast")
    ) == to_multiset([(0.0,)] * 168)


def test_incidents_from_same_owner_tend_to_share_theme(spark, medium_dir, out):
    assignments = sorted(
        collect_rows(
            incident_themes(spark, medium_dir, out).select("ong_id", "id", "theme")
        )
    )
    cluster_sizes = Counter(theme for *_, theme in assignments)
    shares = [size / len(assignments) for size in cluster_sizes.values()]
    agreement = np.mean(
        [a[2] == b[2] for a, b in pairwise(assignments) if a[0] == b[0]]
    )
    assert sorted(cluster_sizes) == list(range(8))
    assert max(shares) <= 0.5
    assert agreement >= 2 * sum(share**2 for share in shares)

    output = Output(spark, out)
    themes = collect_rows(output.latest().read("themes"))
    assert {theme: (size, len(words)) for theme, size, words in themes} == {
        theme: (size, 10) for theme, size in cluster_sizes.items()
    }
    uppercase_df = read_table(spark, medium_dir, "incidents").selectExpr(
        "ong_id", "id", "upper(title) AS title", "upper(description) AS description"
    )
    predictions_df = with_theme(
        uppercase_df.select("ong_id", "id", case_tokens()), load_model(output)
    )
    assert to_multiset(predictions_df.drop("words")) == to_multiset(assignments)


def test_injected_anomalies_rank_as_most_suspicious(large_spark, tmp_path):
    # All organisations, contact details and suspicious activity are synthetic.
    ids = [f"ong{index:02}" for index in range(60)]
    ongs = [
        (o, "Casa", f"{o}@x.example", f"119000000{o[3:]}", "Recife", "PE") for o in ids
    ]
    ongs[0] = (ids[0], "", "none", "0", "", "?")
    incidents = [
        (n, "t", "d", Decimal(10**8 if n in (0, 1) else 100), o)
        for n, o in enumerate(ids)
    ]
    logins = [("guesser", f"guess{n}") for n in range(20)] + [
        ("guesser", ids[2]),
        *zip(ids, ids),
    ]
    deletes = [(ids[3], target) for target in range(10, 20)] + [
        (ids[9], 9),
        ("stranger", 1),
    ]
    data_dir = write_tables(
        tmp_path,
        ongs=ongs,
        incidents=incidents,
        logins=[(seq, at(), *row) for seq, row in enumerate(logins)],
        delete_requests=[(seq, at(), *row) for seq, row in enumerate(deletes)],
    )
    result = {
        row.ong_id: row
        for row in score_suspicious_ongs(large_spark, data_dir).collect()
    }
    assert {o: (row.suspicion_rank, row.reasons) for o, row in result.items()} == {
        **dict.fromkeys(ids, (5, "")),
        ids[0]: (1, "unusable_details,high_amount"),
        ids[1]: (4, "high_amount"),
        ids[2]: (2, "used_by_guessing_device"),
        ids[3]: (2, "deletes_cases_of_others"),
    }
    assert result[ids[0]].score == pytest.approx(
        math.log(60 / 1) + math.log(60 / 2), abs=0.001
    )
    assert result[ids[3]].score == result[ids[3]].deletes_score
