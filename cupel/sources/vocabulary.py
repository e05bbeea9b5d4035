"""Localized word lists for generating sample data. To add a locale, add a file to ``locales``."""

import tomllib
import unicodedata
from dataclasses import dataclass
from functools import cache
from importlib import resources

DEFAULT_LOCALE = "en"

_LOCALE_FILES = resources.files("cupel.sources") / "locales"
# Letters that Unicode normalization does not decompose into a base letter and a combining mark.
_ASCII_TRANSLITERATIONS = str.maketrans(
    {"ß": "ss", "ł": "l", "œ": "oe", "æ": "ae", "ø": "o"}
)


@dataclass(frozen=True)
class Vocabulary:
    """A locale's word lists and the format templates that define its word order."""

    address_pattern: str
    company_pattern: str
    description_pattern: str
    given_names: list[str]
    surnames: list[str]
    streets: list[str]
    street_kinds: list[str]
    cities: list[str]
    countries: list[str]
    goods: list[str]
    qualities: list[str]
    materials: list[str]
    uses: list[str]
    trades: list[str]
    legal_forms: list[str]


def list_locales() -> list[str]:
    """Return the available locale codes in sorted order."""
    file_names = (entry.name for entry in _LOCALE_FILES.iterdir())
    return sorted(
        name.removesuffix(".toml") for name in file_names if name.endswith(".toml")
    )


@cache
def load_vocabulary(locale: str) -> Vocabulary:
    """Load the vocabulary for a supported locale."""
    if locale not in list_locales():
        raise ValueError(f"unknown locale {locale!r}; choose from {list_locales()}")
    text = (_LOCALE_FILES / f"{locale}.toml").read_text(encoding="utf-8")
    return Vocabulary(**tomllib.loads(text))


def to_email_local_part(name: str) -> str:
    """Normalize a name to lowercase ASCII letters for use in an email address."""
    normalized = unicodedata.normalize(
        "NFKD", name.lower().translate(_ASCII_TRANSLITERATIONS)
    )
    return "".join(char for char in normalized if char.isascii() and char.isalpha())
