"""Hand-built edge cases and brute-force checks of the operators."""

from __future__ import annotations

import json
import os
import math
import random

import pytest
from pyspark.sql import functions as F

from aviary import schemas
from aviary.operators import atlas, geo, observations, stats, taxonomy
from aviary.plans import atlas as atlas_plans
from aviary.plans import samples
from aviary.plans.observations import atlas_input
from aviary.sources.tables import read_input
from tests.conftest import as_bag


def test_projection_check_points(spark):
    df = spark.createDataFrame(
        [(60.1699, 24.9384), (65.0121, 25.4651), (69.9076, 27.0252), (float("nan"), 25.0)], "lat double, lon double"
    )
    obs = df.select("lat", "lon", *[F.lit(None).cast("string").alias(c) for c in ("user_anon", "species")])
    got = observations.add_grid(obs).select("n", "e").collect()
    assert [(r.n, r.e) for r in got] == [(667, 338), (721, 342), (775, 350)]


def test_preparation_thresholds_and_orphans(spark):
    recs = spark.createDataFrame(
        [("r1", "u1", "2024-13-05", 60.5, 25.0), ("r1", "u1", "2024-13-05", 60.5, 25.0), ("r2", "u2", "2024-6-7", 61.0, 24.0)],
        "rec_id string, user_anon string, date string, lat double, lon double",
    )
    for c in ("time", "rec_type", "point_count_loc", "url", "real_obs"):
        recs = recs.withColumn(c, F.lit(None).cast("string"))
    for c in ("len", "dur"):
        recs = recs.withColumn(c, F.lit(None).cast("double"))
    ids = spark.createDataFrame(
        [("A", 0.7, "r1", "r1-1"), ("A", 0.6999, "r2", "r2-1"), ("B", float("nan"), "r2", "r2-2"),
         ("B", None, "r2", "r2-3"), ("C", 0.95, "rX", "rX-1"), ("C", 0.99, None, "n-1")],
        "species string, prediction double, rec_id string, result_id string",
    )
    for c, t in (("song_start", "double"), ("isseen", "boolean"), ("isheard", "boolean"),
                 ("orig_prediction", "double"), ("feedback", "string"), ("model_version", "string")):
        ids = ids.withColumn(c, F.lit(None).cast(t))
    species = spark.createDataFrame([("A", 1, None, "Aa", "MX.1")], schemas.SPECIES_LIST)
    out = observations.prepare_observations(recs, ids, species)
    rows = out.select("result_id", "rec_id", "user_anon", "month", "finbif_species").collect()
    # 0.7 exactly passes and pairs with both copies of r1; NaN, null and 0.6999 fail;
    # an unknown recording and a null rec_id each keep one row with empty recording columns.
    assert as_bag(rows) == as_bag([
        ("r1-1", "r1", "u1", 13, "Aa"), ("r1-1", "r1", "u1", 13, "Aa"),
        ("rX-1", "rX", None, None, None), ("n-1", None, None, None, None),
    ])
    assert [f.name for f in out.schema.fields] == list(schemas.OBSERVATION_COLUMNS)


def test_malformed_date_fails(spark):
    recs = spark.createDataFrame([("2024-06",)], "date string")
    y, m, d = observations.date_parts("date")
    with pytest.raises(Exception):
        recs.select(y, m, d).collect()


def test_clean_filter_edges(spark):
    df = spark.createDataFrame(
        [("u", "S", 59.719384, 19.032174, 0.9001), ("u", "S", 70.095071, 31.587662, 1.0),
         ("u", "S", 60.0, 25.0, 0.9), ("u", "S", float("nan"), 25.0, 0.99), (None, "S", 60.0, 25.0, 0.99),
         ("u", "S", 70.0951, 25.0, 0.99)],
        "user_anon string, finbif_species string, lat double, lon double, prediction double",
    )
    assert observations.clean_observations(df).count() == 2


def test_name_lookup_edges(spark):
    lines = [
        (1, "scientific_name\tidentifier\tfinnish_name"), (2, ""), (3, "   "), (4, "A a\tMX.1\tpeippo\r"),
        (5, "B b\tMX.2"), (6, "C c\tMX.3\tvarpunen\textra"), (7, " D d\tMX.4\t　"),
        (8, "A a\tMX.1\ttiainen  "), (9, "E e\tMX.5\t"),
    ]
    got = atlas.name_lookup(spark.createDataFrame(lines, "line_no long, line string"))
    rows = {r.identifier: (r.finnish_name, r.line_no) for r in got.collect()}
    assert rows["MX.1"] == ("tiainen", 8)
    assert "MX.2" not in rows
    assert rows["MX.3"] == ("varpunen", 6)
    assert "MX.4" not in rows  # stripping leaves two fields
    assert "MX.5" not in rows  # the trailing tab is stripped with the whitespace


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(0.95,), (0.95,)], "prediction double")
    h = stats.confidence_histogram(const).orderBy("bin").collect()
    assert len(h) == 100 and sum(r["count"] for r in h) == 2
    assert math.isclose(h[0]["lower"], 0.45) and math.isclose(h[-1]["upper"], 1.45)
    empty = spark.createDataFrame([], "prediction double")
    h = stats.confidence_histogram(empty).collect()
    assert len(h) == 100 and sum(r["count"] for r in h) == 0


def test_reconcile_rules(spark):
    labels = spark.createDataFrame([("Parus major", 0), ("Spinus spinus", 1), ("Aa bb", 2), ("Zz", 3)],
                                   "species string, label_index int")
    tax = spark.createDataFrame(
        [(1, "Parus major", "Aa bb cc", "MX.1"), (2, "Carduelis spinus", "Spinus spinus", "MX.2"),
         (3, "Other", "x, Aa bb; y", "MX.3"), (4, "Parus major", None, None)],
        "row_order long, scientific_name string, synonyms string, identifier string",
    )
    got = {r.species: (r.finbif_species, r.identifier) for r in taxonomy.reconcile_species(labels, tax).collect()}
    # Exact name wins and the last duplicate's (null) identifier counts; the first synonym row
    # wins, also inside a trinomial; no match gives nulls.
    assert got == {
        "Parus major": ("Parus major", None), "Spinus spinus": ("Carduelis spinus", "MX.2"),
        "Aa bb": ("Parus major", None), "Zz": (None, None),
    }


def test_random_sample_is_exact_and_repeatable(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("v"))
    a = samples.sample_random(df, 100, 42)
    assert a.count() == 100
    assert as_bag(a.collect()) == as_bag(samples.sample_random(df, 100, 42).collect())
    assert samples.sample_random(df, 5000, 42).count() == 1000


def _brute_cells(grid, x, y):
    out = []
    for row in range(grid.rows):
        for col in range(grid.cols):
            cx = grid.min_x + col * 2 * grid.r + (1.5 * grid.r if row % 2 else 0.0)
            cy = grid.min_y + row * grid.h
            rx, ry = abs(x - cx), abs(y - cy)
            if ry <= grid.h / 2 + 1e-12 and math.sqrt(3) * rx + ry <= math.sqrt(3) * grid.r + 1e-12:
                out.append((row, col))
    return out


def test_hex_assignment_matches_brute_force(spark):
    grid = geo.HexGrid(20.0, 60.0, 0.1, 12, 10)
    rnd = random.Random(7)
    pts = [(20.0 + rnd.random() * 2.2, 60.0 + rnd.random() * 2.2) for _ in range(800)]
    # Points exactly on a shared edge and on a shared vertex count in both cells.
    pts += [(20.0 + 0.05, 60.0 + grid.h / 2), (20.0 + 0.1, 60.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = as_bag(geo.assign_cells(df, grid).select("x", "y", "row", "col").collect())
    want = as_bag([(x, y, r, c) for x, y in pts for r, c in _brute_cells(grid, x, y)])
    assert got == want


def _even_odd(x, y, rings):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                inside = not inside
    return inside


def test_point_in_land_matches_brute_force(spark):
    shell = [(0.0, 0.0), (4.0, 0.0), (4.0, 3.0), (2.0, 1.5), (0.0, 3.0), (0.0, 0.0)]
    hole = [(1.0, 0.5), (3.0, 0.5), (3.0, 1.0), (1.0, 1.0), (1.0, 0.5)]
    island = [(5.0, 5.0), (6.0, 5.0), (6.0, 6.0), (5.0, 5.0)]
    rings = spark.createDataFrame(
        [("X", 1, 0, [{"x": a, "y": b} for a, b in shell]), ("X", 1, 1, [{"x": a, "y": b} for a, b in hole]),
         ("X", 2, 0, [{"x": a, "y": b} for a, b in island])],
        schemas.BOUNDARIES,
    )
    rnd = random.Random(3)
    pts = [(rnd.random() * 7 - 0.5, rnd.random() * 7 - 0.5) for _ in range(600)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = {(r.x, r.y): r.inside for r in geo.flag_in_land(df, rings).collect()}
    for x, y in pts:
        assert got[(x, y)] == _even_odd(x, y, [shell, hole, island])
    border = spark.createDataFrame([(2.0, 0.0), (2.0, 0.5)], "x double, y double")
    assert all(r.inside for r in geo.flag_in_land(border, rings).collect())


@pytest.mark.parametrize("rule", ["literal", "classes", "all"])
def test_atlas_matches_per_square_loop(spark, data_root, rule):
    data_dir = f"{data_root}/sf0.001"
    got = as_bag(atlas_plans.candidates(spark, data_dir, rule).collect())

    obs = atlas_input(spark, data_dir).collect()
    squares = read_input(spark, data_dir, "squares").orderBy("row_order").collect()
    docs = {r.file_name: json.loads(r.doc) for r in read_input(spark, data_dir, "square_docs").collect()}
    exps = {r.file_name: json.loads(r.doc) for r in read_input(spark, data_dir, "expectations").collect()}
    names = {r.identifier: r.finnish_name for r in atlas_plans.name_lookup(spark, data_dir).collect()}
    classes = {"MY.atlasClassEnumA", "MY.atlasClassEnumB", "MY.atlasClassEnumC", "MY.atlasClassEnumD"}
    want = []
    for sq in squares:
        key = f"{sq.ykj_n}_{sq.ykj_e}.json"
        if key not in docs:
            continue
        doc = docs[key]
        recorded = set()
        for entry in doc.get("data") or []:
            sid, cls = entry.get("speciesId"), entry.get("atlasClass")
            if sid is None:
                continue
            marks = {"literal": not (isinstance(cls, str) and cls in classes),
                     "classes": isinstance(cls, str) and cls in classes, "all": True}[rule]
            if marks:
                recorded.add(sid)
        exp = exps.get(key) or {}
        meta = (doc.get("name"), (doc.get("activityCategory") or {}).get("value"),
                (doc.get("birdAssociationArea") or {}).get("value"))
        for o in obs:
            if (o.n, o.e) != (sq.ykj_n, sq.ykj_e) or o.identifier is None or o.identifier in recorded:
                continue
            name = names.get(o.identifier)
            if not name:
                continue
            preds = ((exp.get(name) or {}).get("predictions")) or []
            if not preds or preds[0].get("value") is None or preds[0]["value"] < 1.0:
                continue
            want.append(tuple(o) + (name, round(preds[0]["value"], 2)) + meta)
    assert got == as_bag(want)


def test_approximations_within_bounds(spark, data_root):
    from aviary.plans import observations as obs_plans
    from aviary.plans import statistics as stat_plans

    data_dir = f"{data_root}/sf0.01"
    preds = {}
    for r in obs_plans.prepared(spark, data_dir).where("finbif_species IS NOT NULL").select(
            "finbif_species", "prediction").collect():
        preds.setdefault(r.finbif_species, []).append(r.prediction)
    for r in stat_plans.approx_confidence_quantiles(spark, data_dir).collect():
        values = sorted(preds[r.finbif_species])
        n = len(values)
        assert r.observations == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)
    users = {}
    for r in obs_plans.clean(spark, data_dir).select("finbif_species", "user_anon").collect():
        users.setdefault(r.finbif_species, set()).add(r.user_anon)
    for r in stat_plans.approx_users_per_species(spark, data_dir).collect():
        exact = len(users[r.finbif_species])
        assert abs(r.users_estimate - exact) <= 0.05 * exact


def test_clipped_cells_agree_with_sampled_land(spark, data_root):
    from aviary.plans import density as density_plans

    data_dir = f"{data_root}/sf0.01"
    border = density_plans.rings(spark, data_dir)
    grid = geo.make_grid(border)
    rings = [[(p.x, p.y) for p in r.ring] for r in border.collect()]
    counted = {(r.row, r.col) for r in density_plans.hex_counts(spark, data_dir).collect()}
    kept = {(r.row, r.col) for r in density_plans.clip_hex_cells(spark, data_dir).collect()}
    assert kept <= counted
    border_pts = [
        (x1 + (x2 - x1) * t / 20, y1 + (y2 - y1) * t / 20)
        for ring in rings for (x1, y1), (x2, y2) in zip(ring, ring[1:]) for t in range(21)
    ]
    for row, col in counted:
        cx = grid.min_x + col * 2 * grid.r + (1.5 * grid.r if row % 2 else 0.0)
        cy = grid.min_y + row * grid.h
        samples_in_hex = [
            (cx + grid.r * a / 6, cy + grid.h / 2 * b / 6)
            for a in range(-6, 7) for b in range(-6, 7)
            if math.sqrt(3) * abs(grid.r * a / 6) + abs(grid.h / 2 * b / 6) <= math.sqrt(3) * grid.r
        ]
        on_land = any(_even_odd(x, y, rings) for x, y in samples_in_hex)
        near_border = any(math.hypot(x - cx, y - cy) <= grid.r * 1.01 for x, y in border_pts)
        if on_land:
            assert (row, col) in kept
        if (row, col) in kept:
            assert on_land or near_border


def test_projection_implementations_agree(spark, data_root):
    from aviary.functions.ykj import with_ykj_coordinates
    from aviary.plans import observations as obs_plans

    rows = obs_plans.prepared(spark, f"{data_root}/sf0.01").where(
        "lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)").select("lat", "lon")
    fast = with_ykj_coordinates(rows, vectorized=True).collect()
    exact = with_ykj_coordinates(rows, vectorized=False).collect()
    assert len(fast) == len(exact) > 0
    for a, b in zip(sorted(fast), sorted(exact)):
        assert abs(a.northing - b.northing) < 1e-3 and abs(a.easting - b.easting) < 1e-3


def test_atlas_summaries_agree_with_candidates(spark, data_root):
    from collections import Counter, defaultdict

    data_dir = f"{data_root}/sf0.01"
    rows = atlas_plans.candidates(spark, data_dir, "literal").collect()
    listings = Counter((r.ykj_n, r.ykj_e) for r in read_input(spark, data_dir, "squares").collect())

    per_key = defaultdict(list)
    for r in rows:
        per_key[(r.n, r.e, r.identifier)].append(r)
    want_new = []
    for (n, e, ident), rs in per_key.items():
        k = listings[(n, e)]
        assert len(rs) % k == 0
        want_new.append((n, e, ident, rs[0].finnish_name, rs[0].atlas_prediction, len(rs) // k,
                         max(x.prediction for x in rs)))
    got_new = atlas_plans.atlas_new_species_per_square(spark, data_dir).collect()
    assert as_bag(got_new) == as_bag(want_new)

    areas = defaultdict(list)
    for r in rows:
        areas[r.bird_association_area].append(r)
    want_areas = [(a, len({(x.n, x.e) for x in rs}), len(rs), len({x.identifier for x in rs})) for a, rs in areas.items()]
    assert as_bag(atlas_plans.candidates_per_association_area(spark, data_dir).collect()) == as_bag(want_areas)

    per_square = Counter((r.n, r.e) for r in rows)
    for r in atlas_plans.square_filter_counts(spark, data_dir).collect():
        assert r.candidates * listings[(r.n, r.e)] == per_square.get((r.n, r.e), 0)
        assert r.observations >= r.after_exclusion >= r.candidates


def test_raw_file_readers(spark, tmp_path):
    from aviary.sources.tables import read_documents, read_name_file

    docs = tmp_path / "docs"
    docs.mkdir()
    (docs / "667_338.json").write_text('{"name": "Ääni", "data": []}', encoding="utf-8")
    (docs / "668_339.json").write_text('{\n "name": "B",\n "data": [{"speciesId": "MX.1"}]\n}', encoding="utf-8")
    (docs / "notes.txt").write_text("not a document", encoding="utf-8")
    got = {r.file_name: r.doc for r in read_documents(spark, str(docs)).collect()}
    assert set(got) == {"667_338.json", "668_339.json"}
    assert json.loads(got["667_338.json"])["name"] == "Ääni"
    meta = {(r.n, r.e): r.species_listed for r in atlas.square_metadata(read_documents(spark, str(docs))).collect()}
    assert meta == {(667, 338): 0, (668, 339): 1}

    names = tmp_path / "names.tsv"
    names.write_text("scientific_name\tidentifier\tfinnish_name\n\nA a\tMX.1\tpeippo\r\nB b\tMX.2\n", encoding="utf-8")
    lines = read_name_file(spark, str(names)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines][:3] == [
        (1, "scientific_name\tidentifier\tfinnish_name"), (2, ""), (3, "A a\tMX.1\tpeippo\r")]
    assert len(lines) == 4
    lookup = {r.identifier: r.finnish_name for r in atlas.name_lookup(read_name_file(spark, str(names))).collect()}
    assert lookup == {"MX.1": "peippo"}


def test_large_exports_are_read_by_several_tasks(spark, tmp_path):
    from aviary.sources.tables import scan_csv

    header, row = "species,count,breedingtime,finbif_species,identifier\n", '"Parus ""maj"", or",{},early,,MX.1\n'
    plain, spanning = tmp_path / "plain.csv", tmp_path / "spanning.csv"
    plain.write_text(header + "".join(row.format(i) for i in range(4000)))
    spanning.write_text(header + '"two\nlines",1,,,\n' + row.format(2))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = scan_csv(spark, str(plain), schemas.SPECIES_LIST)
        assert got.select(F.spark_partition_id()).distinct().count() > 3
        assert sorted(r["count"] for r in got.where("species = 'Parus \"maj\", or'").collect()) == list(range(4000))
        assert [r.species for r in scan_csv(spark, str(spanning), schemas.SPECIES_LIST).collect()] == ["two\nlines", 'Parus "maj", or']
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_binding_and_single_header_round_trip(spark, tmp_path):
    from aviary.sources.sinks import read_csv_one_header, sink_csv_one_header
    from aviary.sources.tables import scan_csv

    raw = tmp_path / "species.csv"
    # Columns in another order than the declared schema, plus one extra column.
    raw.write_text(
        'identifier,extra,species,count,finbif_species,breedingtime\n'
        'MX.1,x,"Parus major",5,"Parus major",early\n'
        'MX.2,y,"Dog, barking",7,,\n',
        encoding="utf-8",
    )
    got = scan_csv(spark, str(raw), schemas.SPECIES_LIST).collect()
    assert [tuple(r) for r in got] == [
        ("Parus major", 5, "early", "Parus major", "MX.1"), ("Dog, barking", 7, None, None, "MX.2")]

    rows = [("a;b", 1.5, None), ('say "hi"', None, True), ("", 2.0, False)]
    df = spark.createDataFrame(rows, "s string, x double, b boolean").repartition(3)
    out = str(tmp_path / "out")
    sink_csv_one_header(df, out, sep=";")
    parts = sorted(p for p in os.listdir(out) if p.endswith(".csv") and p[0] != ".")
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    assert text.splitlines()[0] == "s;x;b" and text.count("s;x;b") == 1
    back = read_csv_one_header(spark, out, df.schema, sep=";").collect()
    assert as_bag(back) == as_bag(rows)


def test_delimited_outputs_keep_every_value(spark, tmp_path):
    from aviary.sources.sinks import read_csv_one_header, read_csv_output, sink_csv, sink_csv_one_header

    rows = [(" outer ", 1), ("two\nlines", 2), ('a "quoted"; one,', 3), ("", 4), (None, 5), ("back\\slash", 6)]
    df = spark.createDataFrame(rows, "s string, i int").coalesce(1)
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    sink_csv_one_header(df, one, sep=";")
    sink_csv(df, many)
    assert as_bag(read_csv_one_header(spark, one, df.schema, sep=";").collect()) == as_bag(rows)
    assert as_bag(read_csv_output(spark, many, df.schema).collect()) == as_bag(rows)


def test_malformed_date_of_an_unidentified_recording_fails(spark):
    recs = spark.createDataFrame([("r1", "junk")], "rec_id string, date string")
    for field in schemas.RECORDINGS.fields:
        if field.name not in recs.columns:
            recs = recs.withColumn(field.name, F.lit(None).cast(field.dataType))
    ids = spark.createDataFrame([], schemas.IDENTIFICATIONS)
    species = spark.createDataFrame([], schemas.SPECIES_LIST)
    with pytest.raises(Exception):
        observations.prepare_observations(recs, ids.union(spark.createDataFrame([tuple([None] * len(ids.columns))], ids.schema).fillna({"prediction": 0.9})), species).collect()


def test_species_maps_resume(spark, data_root, tmp_path):
    from aviary.plans import maps

    data, out = f"{data_root}/sf0.001", str(tmp_path / "maps")
    first = as_bag(maps.species_map_export(spark, data, out).collect())
    assert first and maps.pending_species(spark, data, out).count() == 0
    # A run that stopped before its marks were written: one species lost half of its points.
    slug = first[0][1]
    marks = f"{out}/{maps.MARKS}"
    left = maps.finished_slugs(spark, out).where(F.col("slug") != slug).collect()
    spark.createDataFrame(left, "slug string").write.mode("overwrite").parquet(marks)
    half = spark.read.parquet(f"{out}/slug={slug}").limit(0).collect()
    spark.createDataFrame(half, spark.read.parquet(f"{out}/slug={slug}").schema).write.mode("overwrite").parquet(f"{out}/slug={slug}")
    assert [r.slug for r in maps.pending_species(spark, data, out).select("slug").distinct().collect()] == [slug]
    assert as_bag(maps.species_map_export(spark, data, out).collect()) == first


def test_random_sample_ignores_file_splits(spark, data_root):
    def draw(split):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        return as_bag(samples.sample_random_identifications(spark, f"{data_root}/sf0.01").collect())

    try:
        assert draw("128m") == draw("64k")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
