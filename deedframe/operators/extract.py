"""Extraction and classification operators: ``DataFrame -> DataFrame``.

Each operator appends derived columns to its input and keeps every input row
and column unchanged. All work is done in built-in Spark expressions, so the
operators stay inside the JVM and fuse with the scan into one stage.
Intermediate parse stages are separate projections whose columns are each
computed once per row; helper columns start with ``_df_`` and are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedframe.functions import description as D
from deedframe.functions import document as Doc
from deedframe.functions import parties as P
from deedframe.functions.classify import property_class, transaction_class
from deedframe.functions.text import normalize_lines, normalize_one_line
from deedframe.functions.vocab import BOUNDARY_LABEL, FIELD_LABELS


def q(name: str):
    """A column by its exact name; dots, spaces and ``&`` are not paths."""
    return F.col("`" + name.replace("`", "``") + "`")


def check_free(df: DataFrame, names) -> None:
    """Refuse output names that clash with input columns (any case)."""
    existing = {c.lower(): c for c in df.columns}
    clashes = [existing[n.lower()] for n in names if n.lower() in existing]
    if clashes:
        raise ValueError(f"input columns clash with derived columns: {clashes}")


# Registry header names of the eleven description outputs and the two areas.
PROPERTY_FIELDS = list(FIELD_LABELS) + [BOUNDARY_LABEL]
AREA_FIELDS = ["EXTENT in SqFt", "BUILT in SqFt"]


def normalize_text(df: DataFrame, col: str, keep_lines: bool = False, out: str | None = None) -> DataFrame:
    """Clean the whitespace of a text column.

    ``keep_lines=False`` gives the one-line description form (locality label
    unified, all whitespace collapsed); ``keep_lines=True`` cleans each line
    and keeps line feeds. NULL stays NULL. ``out`` defaults to replacing
    ``col``.
    """
    fn = normalize_lines if keep_lines else normalize_one_line
    return df.withColumn(out or col, fn(q(col)))


def boundary_stages(df: DataFrame, col: str) -> DataFrame:
    """Adds ``_df_bounds`` (the boundary clause) and ``_df_main`` (the one-line text around it)."""
    staged = df.withColumn("_df_t", normalize_one_line(F.coalesce(q(col).cast("string"), F.lit(""))))
    staged = staged.withColumn("_df_onwards", D.clause_onwards(F.col("_df_t")))
    staged = staged.withColumn("_df_sides", D.last_side(F.col("_df_onwards")))
    staged = staged.withColumn("_df_after", D.text_after_clause(F.col("_df_onwards"), F.col("_df_sides")))
    return staged.withColumns(
        {
            "_df_main": F.trim(F.concat_ws(" ", F.trim(D.text_before_clause(F.col("_df_t"))), F.trim("_df_after"))),
            "_df_bounds": D.boundary_clause(F.col("_df_onwards"), F.col("_df_after")),
        }
    )


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_df_")])


def extract_boundaries(
    df: DataFrame, col: str, out: str = BOUNDARY_LABEL, main_out: str = "description_main"
) -> DataFrame:
    """Split a description into its boundary clause and the remaining text.

    ``out`` gets the clause (sides ``[N] [S] [E] [W]`` and their text),
    ``main_out`` the one-line text before and after the clause, which holds the
    fields. NULL gives two empty strings.
    """
    check_free(df, [out, main_out])
    staged = boundary_stages(df, col)
    return drop_helpers(
        staged.withColumn(out, F.col("_df_bounds")).withColumn(main_out, F.col("_df_main"))
    )


def extract_property_fields(
    df: DataFrame, col: str, names: dict[str, str] | None = None, areas: bool = True, class_out: str | None = None
) -> DataFrame:
    """Append the ten labelled fields, the boundary clause and the two areas.

    Output names default to ``VILL/COL`` .. ``BUILT``, ``Boundires``,
    ``EXTENT in SqFt`` and ``BUILT in SqFt``; ``names`` renames any of them.
    Fields keep their whole value, such as ``140 SQ.Yds``; the area columns read
    the two area fields and also accept grouped digits (``1,200``) and a space
    inside the unit. A locality without a label is taken from the start.
    ``class_out`` adds the class of :func:`classify_property` from the same parse.
    """
    names = {k: (names or {}).get(k, k) for k in PROPERTY_FIELDS + (AREA_FIELDS if areas else [])}
    check_free(df, [*names.values(), *([class_out] if class_out else [])])
    staged = boundary_stages(df, col).withColumn("_df_pieces", D.field_pieces(F.col("_df_main")))
    pieces = F.col("_df_pieces")
    values = {names[label]: D.field_value(pieces, label) for label in FIELD_LABELS}
    locality = values[names["VILL/COL"]]
    values[names["VILL/COL"]] = F.when(locality != "", locality).otherwise(D.leading_locality(pieces))
    if class_out:
        values[class_out] = property_class(pieces)
    staged = staged.withColumns(values | {names[BOUNDARY_LABEL]: F.col("_df_bounds")})
    if areas:
        staged = staged.withColumns(
            {
                names["EXTENT in SqFt"]: D.extent_square_feet(D.area_text(q(names["EXTENT"]))),
                names["BUILT in SqFt"]: D.built_square_feet(D.area_text(q(names["BUILT"]))),
            }
        )
    return drop_helpers(staged)


def convert_extent(df: DataFrame, col: str, out: str = "EXTENT in SqFt") -> DataFrame:
    """Square yards in ``col`` as a two-decimal square-feet string."""
    check_free(df, [out])
    return df.withColumn(out, D.extent_square_feet(q(col)))


def convert_built(df: DataFrame, col: str, out: str = "BUILT in SqFt") -> DataFrame:
    """Square feet in ``col`` as a two-decimal string."""
    check_free(df, [out])
    return df.withColumn(out, D.built_square_feet(q(col)))


DATE_FIELDS = ["Registration Date", "Execution Date", "Presentation Date"]


def extract_dates(df: DataFrame, col: str, names: list[str] | None = None) -> DataFrame:
    """Registration, execution and presentation date texts from ``(R)``,
    ``(E)`` and ``(P)`` tags."""
    names = names or DATE_FIELDS
    check_free(df, names)
    text = q(col)
    return df.withColumns(
        {
            names[0]: Doc.tagged_date(text, "R"),
            names[1]: Doc.tagged_date(text, "E"),
            names[2]: Doc.tagged_date(text, "P"),
        }
    )


DOCUMENT_FIELDS = ["Document type code", "Document Type"]
VALUE_FIELDS = ["Market Value", "Consideration Value"]


def extract_document_type(df: DataFrame, col: str, names: list[str] | None = None) -> DataFrame:
    """Four-digit deed code and deed name from the nature-and-value text."""
    names = names or DOCUMENT_FIELDS
    check_free(df, names)
    text = q(col)
    return df.withColumns({names[0]: Doc.document_code(text), names[1]: Doc.document_name(text)})


def extract_values(df: DataFrame, col: str, names: list[str] | None = None) -> DataFrame:
    """Market and consideration values as digit strings."""
    names = names or VALUE_FIELDS
    check_free(df, names)
    text = q(col)
    return df.withColumns({names[0]: Doc.market_value(text), names[1]: Doc.consideration_value(text)})


def _party_stages(df: DataFrame, col: str) -> DataFrame:
    """Adds ``_df_parties``: the tagged parties of the party text."""
    staged = df.withColumn("_df_entries", P.entries(q(col)))
    return staged.withColumn("_df_parties", P.tagged_parties(F.col("_df_entries")))


def explode_parties(df: DataFrame, col: str, key: str = "record_id") -> DataFrame:
    """One row per tagged party: ``key, position, tag, side, name``.

    Records without a tagged party give no rows. The explode is a narrow
    generator, so no shuffle is involved. It is an outer one, because Spark
    otherwise looks for empty lists first and so parses every text twice.
    """
    return (
        _party_stages(df.select(q(key).alias(key), q(col)), col)
        .select(key, F.explode_outer("_df_parties").alias("_df_e"))
        .where("_df_e is not null")
        .select(key, "_df_e.position", "_df_e.tag", "_df_e.side", "_df_e.name")
    )


PARTY_FIELDS = ["Seller", "Buyer"]


def extract_parties(df: DataFrame, col: str, names: list[str] | None = None, as_arrays: bool = False) -> DataFrame:
    """Distinct, ordered seller and buyer names per record.

    The first spelling per duplicate key is kept, per side; names are joined
    with line feeds, or kept as arrays with ``as_arrays=True``.
    """
    names = names or PARTY_FIELDS
    check_free(df, names)
    staged = _party_stages(df, col)
    entries = F.col("_df_parties")
    sellers = P.distinct_names(entries, "seller")
    buyers = P.distinct_names(entries, "buyer")
    if not as_arrays:
        sellers, buyers = F.array_join(sellers, "\n"), F.array_join(buyers, "\n")
    return drop_helpers(staged.withColumns({names[0]: sellers, names[1]: buyers}))


def classify_transaction(df: DataFrame, col: str = "Document Type", out: str = "Transaction Type") -> DataFrame:
    """``Sales``, ``Lease`` or ``Others`` from a deed-name column."""
    check_free(df, [out])
    return df.withColumn(out, transaction_class(q(col)))


def classify_property(df: DataFrame, col: str, out: str = "Property Type") -> DataFrame:
    """Property class from the description's fields, ignoring its boundary clause."""
    check_free(df, [out])
    staged = boundary_stages(df, col).withColumn("_df_pieces", D.field_pieces(F.col("_df_main")))
    return drop_helpers(staged.withColumn(out, property_class(F.col("_df_pieces"))))
