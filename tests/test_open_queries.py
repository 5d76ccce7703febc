"""Jobs without a fixed result, checked against brute force or their bounds."""

import duckdb
from pyspark.sql import functions as F

from deedframe.operators import network
from deedframe.operators.network import connected_components
from deedframe.plans import audits, parties, reports
from deedframe.plans import sql_fragments as S


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW deed_rows AS SELECT * FROM read_parquet('{folder}/deed_rows.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_documents_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in _duck(
            folder,
            f"SELECT office_code, CAST(date_trunc('month', extracted_at AT TIME ZONE 'UTC') AS DATE), "
            f"count(DISTINCT {S.doc_key('doc_no')}) FROM deed_rows "
            f"WHERE doc_no IS NOT NULL AND {S.doc_key('doc_no')} <> '' GROUP BY ALL",
        )
    )
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_documents(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


def test_approx_value_quantiles_rank_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    values = {}
    for office, v in _duck(
        folder,
        f"WITH {S.RECORDS} SELECT office_code, TRY_CAST(nullif({S.value_text('nature_value', 'Mkt')}, '') AS BIGINT) AS m "
        "FROM records",
    ):
        if v is not None:
            values.setdefault(office, []).append(v)
    rows = reports.approx_value_quantiles(spark, folder).collect()
    assert {r["office_code"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["office_code"]])
        n = len(vals)
        assert r["records_with_value"] == n
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert got in vals
            lo, hi = vals.index(got) + 1, n - vals[::-1].index(got)
            assert min(abs(lo - q * n), abs(hi - q * n)) <= 0.01 * n + 1 or lo <= q * n <= hi


def test_connected_components_match_union_find(spark):
    edges = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "d"), (4, "e"), (4, "d"), (5, "f"), (6, "c"), (6, "g")]
    df = spark.createDataFrame(edges, "item long, member string")
    got = {r["member"]: r["component"] for r in connected_components(df, "item", "member").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_item = {}
    for i, m in edges:
        by_item.setdefault(i, []).append(m)
    for ms in by_item.values():
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for _, m in edges:
        groups.setdefault(find(m), set()).add(m)
    want = {m: min(g) for g in groups.values() for m in g}
    assert got == want


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    """A chain of 3,000 members, whose smallest is at one end, and a group of its own."""
    rounds, contract = [], network._contract
    monkeypatch.setattr(network, "_contract", lambda *args: rounds.extend(contract(*args)) or rounds)
    links = spark.range(3000).selectExpr("id as item", "explode(array(id, id + 1)) as member")
    links = links.unionByName(spark.createDataFrame([(-1, 9000), (-1, 9001), (-2, 9002)], links.schema))
    got = {r.member: r.component for r in connected_components(links, "item", "member").collect()}
    assert got == {**dict.fromkeys(range(3001), 0), 9000: 9000, 9001: 9000, 9002: 9002}
    sizes = [r.count() for r in rounds]
    assert sum(sizes) < 4 * sizes[0]


def _parses(df):
    """How often a plan splits party texts into parties."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Generate explode")


def test_name_variants_parse_the_deeds_once(spark, data_dir):
    assert _parses(parties.fuzzy_party_matching(spark, f"{data_dir}/sf0.001")) == 0


def test_resale_chains_choose_rows_after_parsing_descriptions(spark, data_dir):
    changes = parties._ownership_changes(parties.read_deeds(spark, f"{data_dir}/sf0.001"))
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.strip(" :+-").startswith("Filter")]
    assert filters and not any("property_description" in line for line in filters)


def test_party_network_components_are_consistent(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    comp = parties.party_network_components(spark, folder)
    rows = comp.collect()
    assert len({r["party_key"] for r in rows}) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r["component"]] = sizes.get(r["component"], 0) + 1
        assert r["component"] <= r["party_key"]
    for r in rows:
        assert r["component_parties"] == sizes[r["component"]]


def test_resale_chain_on_made_up_rows(spark, tmp_path):
    # Made-up registrations of one property: A sells to B, B mortgages it to BANK, then B sells to C and E,
    # who sell their shares on to D and F; an unrelated sale and another plot follow.
    rows = [
        (1, "1/2020", "PLOT: 9 EXTENT: 10SQ.Yds", "1-1-2020", "0101 Sale Deed", "1.(EX)A 2.(CL)B"),
        (2, "2/2020", "PLOT: 9 EXTENT: 10SQ.Yds", "1-6-2020", "0202 Mortgage Without Possession", "1.(EX)B 2.(CL)BANK"),
        (3, "3/2021", "plot :9  Boundires: [N]: ROAD 4", "1-1-2021", "0101 Sale Deed", "1.(EX)B 2.(CL)C 3.(CL)E"),
        (4, "4/2022", "PLOT: 9", "1-1-2022", "0101 SALE DEED", "1.(EX)C 2.(CL)D"),
        (5, "5/2023", "PLOT: 9", "1-1-2023", "0301 Gift Settlement", "1.(EX)E 2.(CL)F"),
        (6, "6/2023", "PLOT: 9", "1-1-2023", "0101 Sale Deed", "1.(EX)X 2.(CL)Y"),
        (7, "7/2023", "PLOT: 7", "1-1-2023", "0101 Sale Deed", "1.(EX)D 2.(CL)Z"),
        (8, "3/2021", "PLOT: 9", "1-1-2021", "0101 Sale Deed", "1.(EX)B 2.(CL)C 3.(CL)E"),  # a later extract of 3/2021
        (9, None, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows + rows[:3],
        "record_id long, doc_no string, property_description string, day string, nature_value string, parties string",
    )
    df = df.withColumns(
        {
            "office_code": F.lit("0001"),
            "deed_dates": F.concat(F.lit("(R) "), "day"),
            "extracted_at": F.timestamp_seconds(F.col("record_id")),
        }
    )
    df.write.parquet(str(tmp_path / "deed_rows.parquet"))
    rows = parties.property_resale_chains(spark, str(tmp_path)).collect()
    got = sorted((r.chain, r.bought_record_id, r.party_key, r.sold_record_id) for r in rows)
    assert got == [(1, 1, "B", 8), (1, 8, "C", 4), (1, 8, "E", 5)]


def test_registrations_per_party_matches_exploded_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    exploded = parties.tagged_parties(parties.read_deeds(spark, folder)).select("side", "party_key", "record_id").collect()
    want = {}
    for side, key, rid in exploded:
        want.setdefault((side, key), set()).add(rid)
    got = {(r["side"], r["party_key"]): r["deeds"] for r in parties.registrations_per_party(spark, folder).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_learned_classifier_covers_every_record(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pred = audits.learned_property_classifier(spark, folder)
    rows = pred.collect()
    n = parties.read_deeds(spark, folder).select("record_id").distinct().count()
    assert len(rows) == n == len({r["record_id"] for r in rows})
    assert all(r["predicted_class"] in ("Flat", "Shop", "Apartment", "House", "Land", "Others") for r in rows)


def test_learned_classifier_cross_validated_agreement(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    result = {r["fold"]: r["agreement"] for r in audits.classifier_agreement(spark, folder).collect()}
    assert result["all"] >= 0.8, result


def test_lower_median_by_group_matches_sorting(spark):
    import random

    from deedframe.operators.registry import lower_median_by_group

    rng = random.Random(7)
    rows = [("big", float(rng.randint(0, 500))) for _ in range(5000)]
    rows += [("ties", 3.0)] * 7 + [("ties", 1.0)] * 2
    rows += [("one", 9.5), ("two", 2.0), ("two", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for accuracy in (10, 100, 10_000):
        got = {r["g"]: (r["records"], r["median"]) for r in lower_median_by_group(df, ["g"], "v", accuracy).collect()}
        want = {}
        for g in {r[0] for r in rows}:
            vals = sorted(v for k, v in rows if k == g)
            want[g] = (len(vals), vals[(len(vals) + 1) // 2 - 1])
        assert got == want, accuracy


def test_top_parties_by_deeds_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = parties.tagged_parties(parties.read_deeds(spark, folder)).select(
        "office_code", F.year("registration_date").alias("year"), "side", "party_key", "record_id", "name"
    ).collect()
    deeds, names = {}, {}
    for r in rows:
        key = (r["office_code"], r["year"], r["side"], r["party_key"])
        deeds.setdefault(key, set()).add(r["record_id"])
        names[key] = min(names.get(key, r["name"]), r["name"])
    groups = {}
    for key, ids in deeds.items():
        groups.setdefault(key[:3], []).append((-len(ids), key[3]))
    want = set()
    for g, members in groups.items():
        for rank, (neg, pk) in enumerate(sorted(members)[:5], 1):
            want.add((*g, rank, pk, names[(*g, pk)], -neg))
    got = {tuple(r) for r in parties.top_parties_by_deeds(spark, folder).collect()}
    assert got == want


def test_fuzzy_name_key_groups_spelling_variants(spark):
    # Made-up names: variants of one person, and near misses that must stay apart.
    names = ["K. RAMA RAO", "RAO K RAMAA", "K.RAMA RAO", "P.RAMA RAO", "SREENIVAS", "SRINIVAS", "KUMARR", "KUMAR",
             "BOYAAIAH", "BOBOAIAH", "12", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    keys = [r[0] for r in df.select(parties.fuzzy_name_key(F.col("name"))).collect()]
    k = dict(zip(range(len(names)), keys))
    assert k[0] == k[1] == k[2] != k[3]
    assert k[4] == k[5] and k[6] == k[7] and k[8] != k[9]
    assert k[10] is None and k[11] is None


def test_fuzzy_name_key_keeps_other_names_apart(spark):
    # Made-up names.
    pairs = [("V.LAKSHMI", "LAXMI W", True), ("MURTHY", "Murti", True), ("RAJA RAO", "ROJA RAO", False),
             ("S.KUPAANNA", "S.KUPAINI", False), ("Y.RAMA", "I.RAMA", False), ("H.RAMA", "RAMA", False)]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean")
    for a, b, same, equal in df.withColumn("equal", parties.fuzzy_name_key(F.col("a")) == parties.fuzzy_name_key(F.col("b"))).collect():
        assert equal == same, (a, b)


def test_fuzzy_name_key_agrees_with_verified_people(spark, data_dir):
    """Of two spellings in one office, those of one verified person should share a key, and no others."""
    checks = spark.read.parquet(f"{data_dir}/sf0.1/identity_checks.parquet").where("holder_id is not null and paper_name is not null")
    exact = F.regexp_replace(F.upper("paper_name"), r"[^\p{L}\p{N}_]", "")
    names = checks.groupBy("office_code", "holder_id", exact.alias("exact")).agg(F.min("paper_name").alias("name"))
    names = names.withColumn("key", parties.fuzzy_name_key(F.col("name"))).cache()

    def pairs(*columns):
        sizes = names.groupBy("office_code", *columns).count()
        return sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]

    right = pairs("holder_id", "key")
    assert right / pairs("key") >= 0.99
    assert right / pairs("holder_id") >= 0.85


def test_missing_boundaries_matches_brute_force(spark, data_dir):
    from deedframe.operators import extract as X
    from deedframe.plans import extraction

    folder = f"{data_dir}/odd"
    deeds = parties.read_deeds(spark, folder).select("record_id", "property_description")
    rows = X.extract_boundaries(deeds, "property_description", out="b", main_out="m").select(
        "record_id", "property_description", "b"
    ).distinct().collect()
    missing = sorted((r["record_id"], r["property_description"]) for r in rows if r["b"] == "")
    got = [tuple(r) for r in extraction.missing_boundaries(spark, folder).collect()]
    assert got == [(rid, d, len(missing)) for rid, d in missing[:10]]
