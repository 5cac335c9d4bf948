"""Test models for holdout accuracy, absence of data leakage, and handling of edge-case data."""

import math
import random
from collections import Counter
from datetime import datetime
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadwright.plans.inspection.anomalies import (
    flag_unusual_files,
    score_file_anomalies,
)
from loadwright.plans.inspection.layouts import infer_file_layouts, infer_layouts
from loadwright.plans.models import listings, recommendations, tastes
from loadwright.sources.tables import LANDED_FILES, read_table, read_tables
from loadwright.specs import ISO_TIME
from loadwright.tickets import (
    EVENTS,
    EVENTS_FILE,
    LISTINGS,
    LISTINGS_FILE,
    MONTH_FIRST_TIME,
    SALES,
    USERS,
    VENUES,
)
from tests.support import assert_rows_equal, make_df, group_by, make_landed_file_row

OCTOBER = datetime(2008, 10, 1)


def area_under_roc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def get_listings_split(data, later):
    rows = data.greatest(LISTINGS).values()
    return [row for row in rows if row.listtime and (row.listtime >= OCTOBER) == later]


def test_predicts_probability_for_every_holdout_listing(spark, data):
    sold_ids = {sale.listid for sale in data.rows(SALES)}
    predictions_df = listings.predict_listing_sold(spark, data.dir).where(
        "probability BETWEEN 0 AND 1"
    )
    expected = [
        (row.listid, row.listid in sold_ids)
        for row in get_listings_split(data, later=True)
    ]
    assert_rows_equal(predictions_df.drop("probability"), expected)


def test_sale_model_meets_auc_threshold_on_holdout_listings(spark, realistic):
    _, labels, probabilities = zip(
        *listings.predict_listing_sold(spark, realistic.dir).collect()
    )
    assert area_under_roc(labels, probabilities) > 0.72


def test_predicts_price_for_every_holdout_listing(spark, data):
    predictions_df = listings.predict_ticket_price(spark, data.dir).where(
        "predicted_price BETWEEN 1e-9 AND 1e9"
    )
    expected = [
        (row.listid, row.priceperticket) for row in get_listings_split(data, later=True)
    ]
    assert_rows_equal(predictions_df.drop("predicted_price"), expected)


def test_price_model_beats_median_baseline_on_holdout_listings(spark, realistic):
    train_rows = get_listings_split(realistic, later=False)
    median_price = float(
        median(
            row.priceperticket for row in train_rows if (row.priceperticket or 0) > 0
        )
    )
    rows = (
        listings.predict_ticket_price(spark, realistic.dir)
        .where("priceperticket > 0")
        .collect()
    )
    log_mae = fmean(
        abs(math.log(row.predicted_price / float(row.priceperticket))) for row in rows
    )
    assert log_mae < 0.55 * fmean(
        abs(math.log(median_price / float(row.priceperticket))) for row in rows
    )


def test_taste_imputation_covers_every_user(spark, data):
    rows = tastes.impute_user_tastes(spark, data.dir).collect()
    expected = [
        (user.userid, user.likemusicals) for user in data.greatest(USERS).values()
    ]
    assert_rows_equal([row[:2] for row in rows], expected)
    for _, stated, probability, imputed in rows:
        assert 0 <= probability <= 1
        assert imputed == (probability >= 0.5 if stated is None else stated)


def test_taste_imputation_meets_auc_threshold_without_label_leakage(spark, realistic):
    users_df = read_table(spark, realistic.dir, USERS)
    rows = (
        tastes.impute_taste(users_df, "likemusicals")
        .where("stated IS NOT NULL")
        .collect()
    )
    assert (
        area_under_roc([row.stated for row in rows], [row.probability for row in rows])
        > 0.72
    )
    is_first_user = F.col("userid") == rows[0].userid
    flipped_df = users_df.withColumn(
        "likemusicals", F.col("likemusicals") != is_first_user
    )
    flipped_row = (
        tastes.impute_taste(flipped_df, "likemusicals").where(is_first_user).first()
    )
    assert flipped_row.stated != rows[0].stated
    assert flipped_row.probability == pytest.approx(rows[0].probability, abs=1e-9)


def build_taste_vectors(data):
    users = data.greatest(USERS).items()
    return {
        key: np.array([0.5 if t is None else float(t) for t in user[8:]])
        for key, user in users
    }


def test_distances_are_measured_from_segment_centroids(spark, data):
    vectors = build_taste_vectors(data)
    rows = tastes.segment_users_by_taste(spark, data.dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(key, (v != 0.5).sum()) for key, v in vectors.items()],
    )
    segments = group_by(rows, lambda row: row.segment)
    assert sorted(segments) == list(range(5))[: len(segments)]
    for members in segments.values():
        member_vectors = np.array([vectors[row.userid] for row in members])
        distances = ((member_vectors - member_vectors.mean(axis=0)) ** 2).sum(axis=1)
        assert [row.distance for row in members] == pytest.approx(distances)


def test_segments_meet_explained_variance_threshold(spark, realistic):
    vectors = np.array(list(build_taste_vectors(realistic).values()))
    segments_df = tastes.segment_users_by_taste(spark, realistic.dir)
    (inertia,) = segments_df.agg(F.sum("distance")).first()
    assert inertia < 0.72 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_recommends_unpurchased_upcoming_events_to_every_buyer(
    spark, data, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_BLOCK", 2)
    events = data.greatest(EVENTS)
    upcoming_ids = {
        key
        for key, event in events.items()
        if event.starttime and event.starttime >= OCTOBER
    }
    recs_by_buyer = group_by(
        recommendations.recommend_events(spark, data.dir).collect(), lambda r: r[0]
    )
    sales_by_buyer = group_by(data.rows(SALES), lambda sale: sale.buyerid)
    assert set(recs_by_buyer) <= set(sales_by_buyer)
    for buyer, sales in sales_by_buyer.items():
        candidate_ids, rows = upcoming_ids - {sale.eventid for sale in sales}, sorted(
            recs_by_buyer[buyer]
        )
        assert [row.position for row in rows] == [1, 2, 3, 4, 5][: len(candidate_ids)]
        assert len({row.eventid for row in rows} & candidate_ids) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_recommendations_beat_popularity_baseline_on_holdout_sales(spark, realistic):
    dated_sales = [sale for sale in realistic.rows(SALES) if sale.saletime]
    holdout_pairs = {
        (sale.buyerid, sale.eventid) for sale in dated_sales if sale.saletime >= OCTOBER
    }
    sales_df, *dimension_dfs = read_tables(
        spark, realistic.dir, (SALES, USERS, EVENTS, VENUES)
    ).values()
    train_df = sales_df.where("saletime < TIMESTAMP_NTZ '2008-10-01'")
    rows = recommendations.recommend(train_df, *dimension_dfs, "2008-10-01").collect()

    upcoming_ids = {
        key
        for key, e in realistic.greatest(EVENTS).items()
        if (e.starttime or OCTOBER) > OCTOBER
    }
    sale_counts = Counter(
        s.eventid
        for s in dated_sales
        if s.saletime < OCTOBER and s.eventid in upcoming_ids
    )
    baseline_pairs = {
        (row.buyerid, event) for row in rows for event, _ in sale_counts.most_common(5)
    }
    assert len({(r.buyerid, r.eventid) for r in rows} & holdout_pairs) > 1.3 * len(
        baseline_pairs & holdout_pairs
    )


def test_infers_one_layout_per_failed_or_undeclared_file(spark, data):
    status_by_id = {file.id: file.status for file in data.files}
    reasons = [
        (row.file_id, status_by_id.get(row.file_id, "undeclared"))
        for row in data.rows(LANDED_FILES)
    ]
    layouts_df = infer_file_layouts(spark, data.dir).select("file_id", "reason")
    assert_rows_equal(layouts_df, [pair for pair in reasons if pair[1] != "loaded"])


def test_infers_layouts_from_dirty_files(spark):
    # The malformed lines and values are synthetic noise; inference should follow the majority.
    contents = [
        "\ufeffid,name,paid,at\n"
        + '7,"a,b|c",1.50,2/3/2008 4:05:06\n' * 30
        + "x,y,z,w\ncut off",
        "1\tyes\t2008-02-03\t2008-02-03 04:05:06\r\n" * 5,
        "# a title\n" + "1;\n" * 4,
        "Plain words, no table.\nMore words\nEven more\n",
        "\n\n",
    ]
    layouts_df = infer_layouts(
        spark.createDataFrame(enumerate(contents), "file_id LONG, content STRING")
    )
    default_names = [f"column_{n}" for n in range(1, 5)]
    types = [
        ["BIGINT", "VARCHAR(5)", "DECIMAL(18,2)", "TIMESTAMP_NTZ"],
        ["BIGINT", "BOOLEAN", "DATE", "TIMESTAMP_NTZ"],
    ]
    expected = [
        (0, ",", True, 4, 32, ["id", "name", "paid", "at"], types[0], MONTH_FIRST_TIME),
        (1, "\t", False, 4, 5, default_names, types[1], ISO_TIME),
        (2, ";", True, 2, 4, default_names[:2], ["BIGINT", "VARCHAR(1)"], None),
        (3, None, False, 1, 3, default_names[:1], ["VARCHAR(22)"], None),
    ]
    assert_rows_equal(layouts_df, expected)


def test_every_loadable_file_is_scored(spark, data):
    expected = [(file.id, len(file.loaded)) for file in data.files if file.loaded]
    scored_df = flag_unusual_files(spark, data.dir).where(
        "is_unusual IS NOT NULL AND surprise >= 0"
    )
    assert_rows_equal(scored_df.select("file_id", "loaded_rows"), expected)


def test_swapped_ids_and_prices_in_cents_are_flagged(spark, realistic):
    # Build five synthetic files from stored rows: two clean, three with bad data but a valid header.
    rows = random.Random(1).sample(
        [r for r in realistic.rows(LISTINGS) if all(r) and r[6] < 9999], 60
    )
    variants = {
        -1: rows,
        -2: [row._replace(sellerid=row.eventid, eventid=row.sellerid) for row in rows],
        -3: [
            row._replace(priceperticket=row[5] * 100, totalprice=row[6] * 100)
            for row in rows
        ],
    }
    synthetic_files = [
        make_landed_file_row(
            file_id, LISTINGS_FILE, *("|".join(map(str, row)) for row in variant)
        )
        for file_id, variant in variants.items()
    ]
    events = random.Random(1).sample(realistic.rows(EVENTS), 20)
    synthetic_files += [
        make_landed_file_row(
            file_id, EVENTS_FILE, *(template.format(*event) for event in events)
        )
        for file_id, template in {
            -4: "{0}|{1}|{2}|{3}|An evening out|2008-10-01 20:00:00",
            -5: "{0}|{2}|{1}|{3}|An evening out|2008-10-01 20:00:00",
        }.items()
    ]
    landed_df, *table_dfs = read_tables(
        spark, realistic.dir, (LANDED_FILES, LISTINGS, SALES)
    ).values()
    scored_rows = score_file_anomalies(
        landed_df.union(make_df(spark, LANDED_FILES, synthetic_files)), *table_dfs
    ).collect()
    flagged = {row.file_id: row.failed_checks for row in scored_rows if row.is_unusual}
    assert -1 not in flagged and -4 not in flagged
    assert "catid_in_range" in flagged[-5]
    assert "eventid_known" in flagged[-2]
    assert "priceperticket_in_range" in flagged[-3]
    assert len(flagged) < 0.15 * len(scored_rows)
