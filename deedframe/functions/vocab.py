"""Fixed vocabularies of the registry extracts.

These values must match the registry's own spelling exactly, including the
deed names that the source system cuts off at about thirty characters.
"""

# Party role tags that mark a seller (executant side), in priority order.
SELLER_TAGS = ("EX", "MR", "DR", "RR", "PL", "LR", "FP")

# Party role tags that mark a buyer (claimant side), in priority order.
BUYER_TAGS = ("CL", "ME", "DE", "RE", "AY", "LE", "SP")

# All tags; when an entry carries several, the first in this order wins.
PARTY_TAGS = SELLER_TAGS + BUYER_TAGS

# Tags considered common; audit reports look for every other tag.
COMMON_TAGS = ("EX", "CL")

# The ten field labels of a property description, in capture order.
FIELD_LABELS = (
    "VILL/COL",
    "W-B",
    "SURVEY",
    "PLOT",
    "HOUSE",
    "APARTMENT",
    "BLOCK",
    "FLAT",
    "EXTENT",
    "BUILT",
)

# Name of the boundary clause marker and of its output column, as the
# registry spells it.
BOUNDARY_LABEL = "Boundires"

# Deed names that count as sales, compared exactly and case-sensitively.
SALES_DEEDS = (
    "Sale Deed",
    "AGREEMENT OF SALE CUM GPA",
    "Sale Agreement Without Possess",
    "Sale Agreement With Possession",
    "CONVEYANCE FOR CONSIDERATION",
    "CONVEYANCE DEED(WITHOUT CONSID",
    "Sale deed executed by A.P.Hous",
    "Sale Deeds executed by Courts",
    "Sale Certificate",
    "Exchange",
    "Assignment deed",
    "RECONVEYANCE DEED EXECUTED BY",
    "Sale of life interest",
    "Development Agreement Cum GPA",
    "DEVELOPMENT AGREEMENT OR CONST",
    "Sale deed executed by or infav",
    "Sale deed executed by Society",
    "Sale deed in favour of State o",
)

# Deed names that count as leases, compared exactly and case-sensitively.
LEASE_DEEDS = (
    "Lease Deed",
    "Lease in favour of State/Centr",
    "Lease(others)",
    "Surrender of Lease",
    "Transfer of Lease",
)

TRANSACTION_CLASSES = ("Sales", "Lease", "Others")

PROPERTY_CLASSES = ("Flat", "Shop", "Apartment", "House", "Land", "Others")

# Source column names of a registry workbook.
DESCRIPTION_COL = "Description of property"
DATES_COL = "Reg.Date Exe.Date Pres.Date"
NATURE_COL = "Nature & Mkt.Value Con. Value"
PARTIES_COL = "Name of Parties Executant(EX) & Claimants(CL)"
DOCUMENT_TYPE_COL = "Document Type"

# The same columns as they are named in the loaded deed_rows table.
DEED_ROW_COLUMNS = {
    "description": "property_description",
    "dates": "deed_dates",
    "nature": "nature_value",
    "parties": "parties",
}

# Largest number of data rows one worksheet can hold under its header row.
SHEET_DATA_ROW_LIMIT = 1_048_575
