"""Party-level jobs: activity counts, name variants, networks and resale chains.

All of them start from the tagged parties of each distinct record
(:func:`deedframe.operators.extract.explode_parties`) and identify a person by
the duplicate key of the extraction: the upper-cased name with only letters,
digits and ``_`` kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedframe.functions.document import document_name, registration_date
from deedframe.functions.parties import party_entries
from deedframe.operators import extract as X
from deedframe.operators import network as N
from deedframe.operators.records import barrier, doc_key
from deedframe.session import ensure_checkpoint_dir
from deedframe.sources.tables import read_deeds, unique_records


def tagged_parties(deeds: DataFrame) -> DataFrame:
    """One row per tagged party of each distinct record, with its key.

    Columns: ``record_id, office_code, registration_date, position, tag,
    side, name, party_key``. Entries whose key is empty are dropped, and so are
    the nulls of records without parties: an inner explode would parse twice.
    """
    records = unique_records(deeds.select("record_id", "office_code", "deed_dates", "parties"))
    parsed = records.select(
        "record_id",
        "office_code",
        registration_date(F.col("deed_dates")).alias("registration_date"),
        F.explode_outer(party_entries(F.col("parties"))).alias("p"),
    )
    out = parsed.select(
        "record_id",
        "office_code",
        "registration_date",
        "p.position",
        "p.tag",
        "p.side",
        "p.name",
        F.col("p.key").alias("party_key"),
    )
    return out.where(F.col("party_key") != "")


def registrations_per_party(spark: SparkSession, folder: str) -> DataFrame:
    """Deeds per distinct party and side: ``side, party_key, name, deeds``.

    ``name`` is the alphabetically first spelling seen for the key. The
    count is a two-level aggregate (distinct pairs, then counts), so a party
    on a large share of all deeds is combined map-side, not in one task.
    """
    parties = tagged_parties(read_deeds(spark, folder))
    pairs = parties.groupBy("side", "party_key", "record_id").agg(F.min("name").alias("name"))
    return pairs.groupBy("side", "party_key").agg(
        F.min("name").alias("name"), F.count(F.lit(1)).alias("deeds")
    )


def top_parties_by_deeds(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The ``top`` most active sellers and buyers per office and year.

    Ranked by distinct deeds, ties by key; ``name`` is the alphabetically
    first spelling. The party text is parsed once; both aggregates combine
    map-side, and the rank filter on ``row_number`` is planned as a group
    limit applied on each partition before the shuffle, so a large office
    sends only its local leaders.
    """
    parties = tagged_parties(read_deeds(spark, folder)).withColumn("year", F.year("registration_date"))
    keys = ["office_code", "year", "side", "party_key"]
    pairs = parties.groupBy(*keys, "record_id").agg(F.min("name").alias("name"))
    counts = pairs.groupBy(*keys).agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("deeds"))
    order = Window.partitionBy("office_code", "year", "side").orderBy(F.desc("deeds"), F.asc("party_key"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "office_code", F.col("year").cast("int"), "side", F.col("rank").cast("int"), "party_key", "name", "deeds"
    )


#: Spellings of one sound in names written in Latin letters, as patterns over upper-case
#: text with what they become: LAKSHMI/LAXMI, an added H, V/W, long and short vowels
#: (SREENIVAS/SRINIVAS, SOORYA/SURYA), MURTY/MURTI, doubled letters. Initials stay.
NAME_SOUNDS = [
    ("KSH?", "X"),
    (r"(?<=\p{L})H", ""),
    ("W", "V"),
    (r"(?<=\p{L})Y(?![AEIOU])", "I"),
    ("[EI]{2,}", "I"),
    ("[OU]{2,}", "U"),
    (r"(\p{L})\1+", "$1"),
]


def fuzzy_name_key(name) -> F.Column:
    """A spelling-tolerant key for a person's name.

    The name is upper-cased, spellings of one sound are made alike
    (:data:`NAME_SOUNDS`) and its words are sorted, so ``K. RAMA RAO``,
    ``RAO K RAMAA`` and ``K.RAMA RAO`` share a key while ``P.RAMA RAO`` and
    ``K.ROMA RAO`` do not. A name without letters gives NULL.
    """
    plain = F.upper(name)
    for spelling, sound in NAME_SOUNDS:
        plain = F.regexp_replace(plain, spelling, sound)
    words = F.array_sort(F.regexp_extract_all(plain, F.lit("\\p{L}+"), F.lit(0)))
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def fuzzy_party_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants of one name grouped under a shared fuzzy key.

    One row per distinct exact party key: ``party_key, name, match_key``
    (the fuzzy key of :func:`fuzzy_name_key`, or the exact key when the name
    has no letters),
    ``variants`` (distinct exact keys sharing the match key) and ``deeds``.
    Only keys are grouped, never pairs of names, so a common name costs one
    aggregate row per partition rather than a pairwise comparison. The keys are
    stored, as otherwise counting the variants would parse all deeds again.
    """
    ensure_checkpoint_dir(spark)
    parties = tagged_parties(read_deeds(spark, folder))
    per_key = parties.groupBy("party_key").agg(
        F.min("name").alias("name"), F.count_distinct("record_id").alias("deeds")
    )
    keyed = per_key.withColumn("match_key", F.coalesce(fuzzy_name_key(F.col("name")), F.col("party_key"))).checkpoint()
    variants = keyed.groupBy("match_key").agg(F.count(F.lit(1)).alias("variants"))
    return keyed.join(variants, "match_key").select("party_key", "name", "match_key", "variants", "deeds")


def party_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of parties linked by shared deeds.

    One row per party key: ``party_key, name, component`` (the smallest
    party key of its group), ``component_parties`` and ``component_deeds``.
    The parsed parties are stored, as both the links and the names are read from them.
    """
    ensure_checkpoint_dir(spark)
    parties = tagged_parties(read_deeds(spark, folder)).select("record_id", "party_key", "name").distinct().checkpoint()
    edges = parties.select("record_id", "party_key").distinct()
    labels = N.connected_components(edges, "record_id", "party_key")
    names = parties.groupBy("party_key").agg(F.min("name").alias("name"))
    deed_labels = edges.join(labels, "party_key").select("record_id", "component").distinct()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_parties"))
    deeds = deed_labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_deeds"))
    return (
        labels.join(names, "party_key")
        .join(sizes, "component")
        .join(deeds, "component")
        .select("party_key", "name", "component", "component_parties", "component_deeds")
    )


#: Beginnings of the names of deeds that pass ownership on; mortgages, leases and agreements do not.
OWNERSHIP_DEEDS = "(?i)^(sale deed|sale certificate|conveyance|reconveyance|exchange|assignment|gift|settlement|partition|release)"
PLACE_FIELDS = ["VILL/COL", "W-B", "APARTMENT", "BLOCK"]
NUMBER_FIELDS = ["SURVEY", "PLOT", "HOUSE", "FLAT"]


def property_key(fields: dict[str, F.Column]) -> F.Column:
    """Identity of a property within its office, from its parsed fields.

    Each field counts by its lower-cased letters and digits, so spacing,
    punctuation, areas and boundary clauses make no difference. A description
    without a numbered survey, plot, house or flat identifies nothing (NULL).
    """
    plain = {name: F.regexp_replace(F.lower(column), "[^\\p{L}\\p{N}]", "") for name, column in fields.items()}
    parts = [F.when(plain[f] != "", F.concat(F.lit(f"{f.lower()}:"), plain[f])) for f in PLACE_FIELDS + NUMBER_FIELDS]
    return F.when(F.concat_ws("", *(plain[f] for f in NUMBER_FIELDS)).rlike("[0-9]"), F.concat_ws(" ", *parts))


def _ownership_changes(deeds: DataFrame) -> DataFrame:
    """One row per party to each deed that passes a property on, by the newest version of each document."""
    document = F.coalesce(F.nullif(doc_key(F.col("doc_no")), F.lit("")), F.concat(F.lit("#"), F.col("record_id")))
    newest = (
        deeds.select("office_code", document.alias("document"), "extracted_at", "record_id")
        .groupBy("office_code", "document")
        .agg(F.max(F.struct("extracted_at", "record_id")).getField("record_id").alias("record_id"))
    )
    transfers = deeds.where(document_name(F.col("nature_value")).rlike(OWNERSHIP_DEEDS)).select(
        "record_id", "office_code", "property_description", "deed_dates", "parties"
    )
    names = {f: f"_{i}" for i, f in enumerate(X.PROPERTY_FIELDS)}
    parsed = X.extract_property_fields(transfers, "property_description", names=names, areas=False)
    # Behind the barrier, so that choosing rows doesn't parse their descriptions again.
    located = barrier(
        parsed.select(
            "record_id",
            "office_code",
            property_key({f: F.col(names[f]) for f in PLACE_FIELDS + NUMBER_FIELDS}).alias("property_key"),
            registration_date(F.col("deed_dates")).alias("day"),
            "parties",
        )
    ).where("property_key is not null and day is not null")
    changes = located.select(
        "record_id", "office_code", "property_key", "day", F.explode_outer(party_entries(F.col("parties"))).alias("p")
    ).select("*", F.col("p.key").alias("party_key"), (F.col("p.side") == "seller").alias("sells")).drop("p")
    return changes.where("party_key != ''").distinct().join(newest.select("record_id"), "record_id", "left_semi")


def property_resale_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase of a property whose buyer later passes it on, with that next sale.

    One row per buyer and purchase: ``office_code, property_key, chain,
    party_key, bought_record_id, bought_on, sold_record_id, sold_on``. Links
    that meet in a registration share a ``chain``, named by its smallest record
    id; sorted by ``bought_on`` they tell who held the property when. Deeds of
    one day follow each other by record id.

    Only deeds that pass ownership on count (``OWNERSHIP_DEEDS``), so a mortgage
    between two sales does not break a chain. Texts are parsed where they are
    read. A buyer is matched with sales by the same person of the same property,
    so the rows of a busy property are spread over its parties.
    """
    changes = _ownership_changes(read_deeds(spark, folder))
    later = (
        Window.partitionBy("office_code", "property_key", "party_key")
        .orderBy(F.desc("day"), F.desc("record_id"), "sells")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sale = F.when(F.col("sells"), F.struct("record_id", "day"))
    links = (
        changes.withColumn("sale", F.last(sale, ignorenulls=True).over(later))
        .where("not sells and sale is not null and sale.record_id != record_id")
        .select(
            "office_code",
            "property_key",
            "party_key",
            F.col("record_id").alias("bought_record_id"),
            F.col("day").alias("bought_on"),
            F.col("sale.record_id").alias("sold_record_id"),
            F.col("sale.day").alias("sold_on"),
        )
    )
    ensure_checkpoint_dir(spark)
    links = links.checkpoint()
    ends = links.select("bought_record_id", F.explode(F.array("bought_record_id", "sold_record_id")).alias("record_id"))
    chains = N.connected_components(ends, "bought_record_id", "record_id")
    chains = chains.select(F.col("record_id").alias("bought_record_id"), F.col("component").alias("chain"))
    return links.join(chains, "bought_record_id").select(
        "office_code", "property_key", "chain", "party_key", "bought_record_id", "bought_on", "sold_record_id", "sold_on"
    )
