"""Conversions between species names, species keys and occurrence file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

from taxaspark.functions.text import SPACE_CLASS, empty_as_null

UNKNOWN_SPECIES = "Unknown species"

_FIRST_TWO_WORDS = f"[^{SPACE_CLASS}]+(?:[{SPACE_CLASS}]+[^{SPACE_CLASS}]+)?"


def species_key(name: Column) -> Column:
    """Genus and epithet as a key that is safe in file names: ``Polygonia c-album L.`` gives ``Polygonia_c_album``.

    Subspecies therefore share the key of their species. A blank name gives the empty key.
    """
    binomial = regexp_extract(name, _FIRST_TWO_WORDS, 0)
    return btrim(regexp_replace(binomial, "[^A-Za-z0-9]+", "_"), lit("_"))


def species_file_name(key: Column) -> Column:
    """Return the occurrence file name for a species key."""
    return concat(lit("occ_"), key, lit(".jsonl"))


def key_from_path(path: Column) -> Column:
    """Extract the species key from a path's basename, or return an empty string if it is not an occurrence file."""
    return regexp_extract(path, r"occ_([^/]*)\.jsonl\z", 1)


def species_from_key(key: Column) -> Column:
    """Convert a species key to a display name by replacing underscores with spaces."""
    return translate(key, "_", " ")


def species_from_path(path: Column) -> Column:
    """Extract the species name from an occurrence file path, falling back to ``UNKNOWN_SPECIES``."""
    return coalesce(
        species_from_key(empty_as_null(key_from_path(path))), lit(UNKNOWN_SPECIES)
    )


def extract_genus(name: Column) -> Column:
    """Return the text before the first space, or the whole name if it has no space."""
    return substring_index(name, " ", 1)
