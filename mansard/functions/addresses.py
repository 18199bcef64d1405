"""Parse and normalize French addresses into the components that identify a building."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common abbreviations for the street type, which is the first word of a street name.
STREET_TYPES = {
    "ALL": "ALLEE",
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "BD": "BOULEVARD",
    "BLD": "BOULEVARD",
    "BOUL": "BOULEVARD",
    "CH": "CHEMIN",
    "CHE": "CHEMIN",
    "CRS": "COURS",
    "IMP": "IMPASSE",
    "PAS": "PASSAGE",
    "PL": "PLACE",
    "QU": "QUAI",
    "R": "RUE",
    "RTE": "ROUTE",
    "SQ": "SQUARE",
    "VLA": "VILLA",
}

# Abbreviations that can appear anywhere in a street name.
NAME_ABBREVIATIONS = {
    "FBG": "FAUBOURG",
    "FG": "FAUBOURG",
    "ST": "SAINT",
    "STE": "SAINTE",
}

_ACCENTED = "ÀÁÂÄÇÈÉÊËÌÍÎÏÑÒÓÔÖÙÚÛÜŸ"
_UNACCENTED = "AAAACEEEEIIIINOOOOUUUUY"

_MONTHS = "janvier|f.vrier|mars|avril|mai|juin|juillet|ao.t|septembre|octobre|novembre|d.cembre"
_STREET_TYPE_PATTERN = "|".join(
    sorted({*STREET_TYPES, *STREET_TYPES.values(), "ALLÉE"})
)

# Match a house number with an optional bis, ter or letter suffix, but not the day in a date.
_NUMBER = r"0*(\d++)(?:\.0)?(?:\s*(?:bis|ter|quater|[a-dqt])(?=[\s,]))?[\s,]*+"
_HOUSE_NUMBER = rf"(?i)^\s*{_NUMBER}(?!(?:er\s+)?(?:{_MONTHS})\b)"
_NUMBERED_STREET = rf"\s*{_NUMBER}(?:{_STREET_TYPE_PATTERN})\b"

# A free-text note either follows the street name or precedes the house number and street type.
_NOTE_DELIMITER = r"(?:[,;()\r\n]|\s-\s)"
_NOTE = rf"(?s){_NOTE_DELIMITER}.*"
_LEADING_NOTE = (
    rf"(?siu)^(?!{_NUMBERED_STREET}).*?{_NOTE_DELIMITER}(?={_NUMBERED_STREET})"
)


def strip_leading_note(address: Column) -> Column:
    """``12 rue Haute`` for ``Bât. A, 12 rue Haute``."""
    return F.regexp_replace(address, _LEADING_NOTE, "")


def is_numbered_street(address: Column) -> Column:
    """Check whether an address starts with a house number followed by a street type."""
    return address.rlike(f"(?iu)^{_NUMBERED_STREET}")


def house_number(address: Column) -> Column:
    """Extract the leading house number, without bis or ter since the register omits them."""
    return F.nullif(F.regexp_extract(address, _HOUSE_NUMBER, 1), F.lit(""))


def strip_house_number(address: Column) -> Column:
    """Remove the leading house number from an address."""
    return F.regexp_replace(address, _HOUSE_NUMBER, "")


def normalize_street(street: Column) -> Column:
    """Uppercase a street name and strip accents, punctuation and any trailing note."""
    name = F.upper(F.regexp_replace(street, _NOTE, ""))
    name = F.regexp_replace(F.translate(name, _ACCENTED, _UNACCENTED), r"\p{M}", "")
    name = F.replace(F.replace(name, F.lit("Œ"), F.lit("OE")), F.lit("Æ"), F.lit("AE"))
    return F.trim(F.regexp_replace(name, r"[^\p{L}\d]+", " "))


def expand_abbreviations(street: Column) -> Column:
    """Expand the abbreviations in a normalized street name."""

    def lookup_expansion(word: Column, abbreviations: dict[str, str]) -> Column:
        map_entries = ", ".join(
            f"'{short}', '{full}'" for short, full in abbreviations.items()
        )
        return F.try_element_at(F.expr(f"map({map_entries})"), word)

    def expand_word(word: Column, index: Column) -> Column:
        street_type = F.when(index == 0, lookup_expansion(word, STREET_TYPES))
        return F.coalesce(street_type, lookup_expansion(word, NAME_ABBREVIATIONS), word)

    return F.array_join(F.transform(F.split(street, " "), expand_word), " ")
