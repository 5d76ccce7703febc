"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

The reference SQL restates each job's rules directly over the raw tables
(registered as views under their table names), with RE2 regular expressions
and no lookaround, so it is an independent statement of what the Spark job
must return.
"""

# Unicode white space plus the separators U+001C..U+001F, without and with LF.
WS_NO_LF = r"[\t\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
WS = r"[\n\t\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# One row per record_id: repeated loads are exact copies.
RECORDS = "records AS (SELECT DISTINCT * FROM deed_rows)"

# The 18 sales and 5 lease deed names, as SQL lists.
SALES_LIST = (
    "'Sale Deed', 'AGREEMENT OF SALE CUM GPA', 'Sale Agreement Without Possess', "
    "'Sale Agreement With Possession', 'CONVEYANCE FOR CONSIDERATION', 'CONVEYANCE DEED(WITHOUT CONSID', "
    "'Sale deed executed by A.P.Hous', 'Sale Deeds executed by Courts', 'Sale Certificate', 'Exchange', "
    "'Assignment deed', 'RECONVEYANCE DEED EXECUTED BY', 'Sale of life interest', "
    "'Development Agreement Cum GPA', 'DEVELOPMENT AGREEMENT OR CONST', 'Sale deed executed by or infav', "
    "'Sale deed executed by Society', 'Sale deed in favour of State o'"
)
LEASE_LIST = (
    "'Lease Deed', 'Lease in favour of State/Centr', 'Lease(others)', 'Surrender of Lease', 'Transfer of Lease'"
)


def collapse(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'))"


def is_blank(x: str) -> str:
    return f"({x} IS NULL OR NOT regexp_matches({x}, '[^{WS[1:-1]}]'))"


def date_text(x: str, tag: str) -> str:
    return f"coalesce(regexp_extract({x}, '(?i)\\({tag}\\){WS}*([0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}})', 1), '')"


def day_first(text: str) -> str:
    return f"CAST(try_strptime(nullif({text}, ''), '%d-%m-%Y') AS DATE)"


def doc_code(x: str) -> str:
    return f"coalesce(regexp_extract({x}, '^{WS}*([0-9]{{4}})', 1), '')"


def doc_name(x: str) -> str:
    raw = f"regexp_extract({x}, '^[0-9]{{4}}{WS}+([^\\n]+?)(?:{WS}+(?i:mkt\\.value:)|\\n?$)', 1)"
    return f"coalesce({collapse(raw)}, '')"


def value_text(x: str, label: str) -> str:
    raw = f"regexp_extract({x}, '(?i){label}\\.Value:{WS}*(?:Rs\\.?)?{WS}*([0-9,]+)', 1)"
    return f"coalesce(replace({raw}, ',', ''), '')"


def transaction_type(name: str) -> str:
    trimmed = f"regexp_replace({name}, '^{WS}+|{WS}+$', '', 'g')"
    return (
        f"CASE WHEN {trimmed} IN ({SALES_LIST}) THEN 'Sales' "
        f"WHEN {trimmed} IN ({LEASE_LIST}) THEN 'Lease' ELSE 'Others' END"
    )


def doc_key(x: str) -> str:
    return f"regexp_replace({x}, '{WS}+', '', 'g')"


def normalize_one_line(x: str) -> str:
    return collapse(f"regexp_replace({x}, '(?i)VILL{WS}*/{WS}*COL', 'VILL/COL', 'g')")


def two_decimals(x: str) -> str:
    return f"coalesce(printf('%.2f', {x}), '')"


# Per record: the derived fields most reports read.
DERIVED = (
    "derived AS (SELECT record_id, office_code, source_file, deed_dates, nature_value, "
    f"{date_text('deed_dates', 'R')} AS reg_text, "
    f"{day_first(date_text('deed_dates', 'R'))} AS reg_date, "
    f"{day_first(date_text('deed_dates', 'E'))} AS exe_date, "
    f"{doc_name('nature_value')} AS doc_name, "
    f"TRY_CAST(nullif({value_text('nature_value', 'Mkt')}, '') AS BIGINT) AS market, "
    f"TRY_CAST(nullif({value_text('nature_value', 'Cons')}, '') AS BIGINT) AS consideration "
    "FROM records)"
)
