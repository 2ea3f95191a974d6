"""Whole jobs against plain Python: density figures, atlas review, deliveries, stored tables and streams."""

from __future__ import annotations

import json
import math
import random
import shutil
import statistics as plain
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aviary import schemas
from aviary.operators.observations import prepare_observations
from aviary.plans import atlas, classifier, density, exchange, full_run, maps, observations
from aviary.session import hadoop_path
from aviary.sources import versions
from aviary.sources.sinks import read_csv_one_header
from aviary.sources.tables import read_input
from aviary.streaming import incremental
from tests.conftest import as_bag


def test_recordings_are_projected_once(spark, data_root):
    for df in (atlas.candidates(spark, f"{data_root}/sf0.001"), observations.gridded(spark, f"{data_root}/sf0.001")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_density_summary_and_report(spark, data_root):
    data = f"{data_root}/sf0.001"
    rows = observations.clean(spark, data).collect()
    cells = density.clip_hex_cells(spark, data).collect()
    counts = [c["count"] for c in cells]
    want = (
        len(rows), len({r.finbif_species for r in rows}), len({r.user_anon for r in rows}),
        min(r.lat for r in rows), max(r.lat for r in rows), min(r.lon for r in rows), max(r.lon for r in rows),
        plain.fmean(r.prediction for r in rows), plain.stdev(r.prediction for r in rows),
        len(counts), plain.fmean(counts), max(counts),
    )
    assert as_bag(density.density_summary(spark, data).collect()) == as_bag([want])

    report = defaultdict(list)
    for r in density.density_report(spark, data).collect():
        report[r.section].append(r)
    assert {(r.key, r["count"]) for r in report["cell"]} == {(f"{c.row},{c.col}", c["count"]) for c in cells}
    assert f"Observations: {len(rows):,};" in report["summary"][0].text
    assert f"active cells: {len(counts):,}" in report["summary"][0].text
    per_species = defaultdict(int)
    for r in rows:
        per_species[r.finbif_species] += 1
    best = sorted(per_species.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert [(r.key, r["count"]) for r in sorted(report["species"], key=lambda r: r.rank)] == best


def test_review_sheet_matches_the_candidates(spark, data_root):
    data = f"{data_root}/sf0.01"
    found = defaultdict(lambda: defaultdict(set))
    rows = defaultdict(int)
    for r in atlas.candidates(spark, data).collect():
        found[(r.n, r.e)][r.identifier].add((-r.prediction, r.result_id, r.finnish_name, r.atlas_prediction))
        rows[(r.n, r.e, r.identifier)] += 1
    listings = defaultdict(int)
    for s in read_input(spark, data, "squares").collect():
        listings[(s.ykj_n, s.ykj_e)] += 1
    docs = {r.file_name: json.loads(r.doc) for r in read_input(spark, data, "square_docs").collect()}
    sheet = {(r.n, r.e): r for r in atlas.square_candidate_summary(spark, data).collect()}
    assert set(sheet) == set(listings) and found
    for square, r in sheet.items():
        doc = docs.get(f"{square[0]}_{square[1]}.json")
        assert r.has_document == (doc is not None) and r.square_name == (doc or {}).get("name")
        best = sorted((min(obs)[0], ident, *min(obs)[1:]) for ident, obs in found[square].items())
        got = [(-c.best_prediction, c.identifier, c.result_id, c.finnish_name) for c in r.candidates]
        assert got == [b[:4] for b in best] and r.species == len(best)
        assert all(abs(c.expectation - b[4]) <= 0.005001 for c, b in zip(r.candidates, best))
        assert all(c.observations * listings[square] == rows[(*square, c.identifier)] for c in r.candidates)


def test_expected_species_without_a_record(spark, data_root):
    data = f"{data_root}/sf0.01"
    names = {r.identifier: r.finnish_name for r in atlas.name_lookup(spark, data).collect()}
    seen = {(o.n, o.e, names.get(o.identifier)) for o in observations.atlas_input(spark, data).collect()}
    squares = {(s.ykj_n, s.ykj_e) for s in read_input(spark, data, "squares").collect()}
    docs = {r.file_name: json.loads(r.doc) for r in read_input(spark, data, "square_docs").collect()}
    want = []
    for r in read_input(spark, data, "expectations").collect():
        n, e = map(int, r.file_name.removesuffix(".json").split("_"))
        if (n, e) not in squares or r.file_name not in docs:
            continue
        listed = {names.get(x.get("speciesId")) for x in docs[r.file_name].get("data") or []}
        for name, entry in json.loads(r.doc).items():
            values = (entry or {}).get("predictions") or [{}]
            value = values[0].get("value")
            if value is not None and value >= 1 and name not in listed and (n, e, name) not in seen:
                want.append((n, e, name, value))
    assert want and as_bag(atlas.expected_unrecorded_species(spark, data).collect()) == as_bag(want)


def test_delivery_replaces_results(spark, data_root, tmp_path, monkeypatch):
    data, path = f"{data_root}/sf0.001", str(tmp_path / "stored")
    recordings, species = read_input(spark, data, "recordings"), read_input(spark, data, "species_list")
    ids = read_input(spark, data, "identifications")
    old = ids.where(F.crc32("result_id") % 4 != 0)
    # The delivery brings new results and takes back some of the stored ones.
    withdrawn = old.where(F.crc32("result_id") % 4 == 1).withColumn("prediction", F.lit(0.1))
    delivery = ids.where(F.crc32("result_id") % 4 == 0).unionByName(withdrawn)
    first = as_bag(prepare_observations(recordings, old, species).collect())
    want = as_bag(prepare_observations(recordings, ids.where(F.crc32("result_id") % 4 != 1), species).collect())

    def stored(version=None):
        return as_bag(versions.read_version(spark, path, exchange.OBSERVATIONS, version).collect())

    assert exchange.take_delivery(spark, path, old, recordings, species) == 1 and stored() == first
    # A run that stops after its tables are written, but before they are published, changes nothing for readers.
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "hadoop_path", lambda spark, path: 1 / 0 if "published/" in path else hadoop_path(spark, path))
        with pytest.raises(ZeroDivisionError):
            exchange.take_delivery(spark, path, delivery, recordings, species)
    assert stored() == first
    for version in (2, 3):
        assert exchange.take_delivery(spark, path, delivery, recordings, species) == version
        assert stored() == want and stored(1) == first
    counts = exchange.observation_versions(spark, path).where("version = 3").collect()
    named = Counter(r[schemas.OBSERVATION_COLUMNS.index("finbif_species")] for r in want)
    assert {r.finbif_species: r.observations for r in counts} == {s: n for s, n in named.items() if s}
    assert sum(r.added for r in counts) == sum(r.removed for r in counts) > 0


def test_review_shows_only_changes(spark, data_root, tmp_path):
    data, path = f"{data_root}/sf0.01", str(tmp_path / "review")
    table = observations.prepared(spark, data)
    some = table.where(F.crc32("rec_id") % 3 > 0)
    reviews = []
    for version, rows in enumerate((table, some, some), 1):
        found = atlas.update_review(spark, data, rows, path)
        changes = {(r.n, r.e, r.identifier): r for r in found.collect()}
        assert as_bag(read_csv_one_header(spark, f"{path}/changes/{version}", found.schema).collect()) == as_bag(changes.values())
        reviews.append((changes, {(r.n, r.e, r.identifier): r for r in versions.read_version(spark, path, atlas.REVIEW).collect()}))
    whole = atlas.atlas_new_species_per_square(spark, data).collect()
    assert as_bag(reviews[0][1].values()) == as_bag(whole) and {r.status for r in reviews[0][0].values()} == {"new"}
    (_, before), (changes, now) = reviews[:2]
    evidence = lambda r: r and (r.observations, r.max_prediction)
    assert set(changes) == {k for k in before | now if evidence(before.get(k)) != evidence(now.get(k))} and changes
    for key, r in changes.items():
        assert r.status == ("new" if key not in before else "withdrawn" if key not in now else "changed")
        assert (r.observations_before, r.max_prediction_before) == (evidence(before.get(key)) or (0, None))
        assert (r.observations_after, r.max_prediction_after) == (evidence(now.get(key)) or (0, None))
    assert not reviews[2][0]


def test_calibrated_counts(spark, data_root):
    """The curve is the pooled one: neighbouring confidences share a mean wherever outcomes would fall."""
    data = f"{data_root}/sf0.01"
    rows = observations.prepared(spark, data).where("finbif_species IS NOT NULL").select(
        "finbif_species", "prediction", "isseen", "isheard").collect()
    noted = defaultdict(list)
    for r in rows:
        if r.isseen is not None or r.isheard is not None:
            noted[r.prediction].append(bool(r.isseen or r.isheard))
    pools = []
    for prediction in sorted(noted):
        pools.append(([prediction], noted[prediction]))
        while len(pools) > 1 and plain.fmean(pools[-2][1]) >= plain.fmean(pools[-1][1]):
            last = pools.pop()
            pools[-1] = (pools[-1][0] + last[0], pools[-1][1] + last[1])
    points = [p for places, _ in pools for p in places]
    chances = [plain.fmean(outcomes) for places, outcomes in pools for _ in places]
    want, count = defaultdict(float), Counter()
    for r in rows:
        want[r.finbif_species] += float(np.interp(r.prediction, points, chances))
        count[r.finbif_species] += 1
    got = {r.finbif_species: r for r in classifier.calibrated_species_counts(spark, data).collect()}
    assert {s: r.observations for s, r in got.items()} == count
    assert {s: r.expected_correct for s, r in got.items()} == pytest.approx(want)
    assert all(r.share == pytest.approx(want[s] / count[s]) for s, r in got.items())


def test_occurrence_export_sets_invalid_rows_aside(spark, data_root, tmp_path):
    out = str(tmp_path / "occurrences")
    clean = observations.clean(spark, f"{data_root}/odd").count()
    records = exchange.occurrence_export(spark, f"{data_root}/odd", out)
    rejected = spark.read.parquet(f"{out}/rejected")
    assert records.count() > 0 and rejected.where("reason IS NULL").count() == 0
    assert rejected.count() < clean


def test_whole_run_from_raw_and_stored_tables(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    first = {r.product: r.rows for r in full_run.run_all_analyses(spark, data, str(tmp_path / "a")).collect()}
    assert len(first) == 9
    assert first["atlas_candidates"] == atlas.candidates(spark, data).count()
    assert first["clip_hex_cells"] == density.clip_hex_cells(spark, data).count()
    assert first["add_grid"] == observations.gridded(spark, data).count()
    stored = spark.read.parquet(str(tmp_path / "a" / "prepare_observations"))
    again = full_run.run_all_analyses(spark, data, str(tmp_path / "b"), stored).collect()
    assert {r.product: r.rows for r in again} == first


def test_map_export_reports_skipped_species(spark, data_root, tmp_path):
    data, out = f"{data_root}/sf0.001", str(tmp_path / "maps")
    assert {r.status for r in maps.resume_map_export(spark, data, out).collect()} == {"written"}
    second = maps.resume_map_export(spark, data, out).collect()
    assert {(r.status, r.points_written) for r in second} == {("skipped", 0)}


def test_streams_continue_where_they_stopped(spark, data_root, tmp_path):
    """Identifications arrive in two parts; after each, the outputs equal those of the batch jobs."""
    data = tmp_path / "data"
    data.mkdir()
    for name in schemas.INPUTS:
        if name != "identifications":
            shutil.copy(f"{data_root}/sf0.01/{name}.parquet", data / f"{name}.parquet")
    ids = read_input(spark, f"{data_root}/sf0.01", "identifications").repartition(2, "result_id")
    for part in (0, 1, 1):  # The second part is sent twice.
        ids.where(F.crc32("result_id") % 2 == part).write.mode("append").parquet(str(data / "identifications.parquet"))
        for _ in range(2):  # The second start finds nothing new.
            got = incremental.stream_prepare_observations(spark, str(data)).collect()
            assert as_bag(got) == as_bag(observations.prepared(spark, str(data)).collect())
            got = incremental.stream_distinct_observations(spark, str(data)).collect()
            assert as_bag(got) == as_bag(observations.prepared(spark, str(data)).distinct().collect())
            got = incremental.stream_species_counts(spark, str(data)).collect()
            assert as_bag(got) == as_bag(observations.clean(spark, str(data)).groupBy("finbif_species").count().collect())
            got = incremental.stream_atlas_candidates(spark, str(data)).collect()
            assert as_bag(got) == as_bag(atlas.candidates(spark, str(data)).collect())
