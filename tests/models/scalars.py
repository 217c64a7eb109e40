"""Helpers for parsing numbers, delimited fields and lines."""

import re
from fractions import Fraction

WHITESPACE = " \t\n\v\f\r"
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def int64_or_none(value: int) -> int | None:
    return value if -(2**63) <= value < 2**63 else None


def number(text: str | None) -> float | None:
    return (
        float(text)
        if text is not None and DECIMAL.fullmatch(text.strip(WHITESPACE))
        else None
    )


def whole(text: str | None) -> int | None:
    if (
        number(text) is None
        or (fraction := Fraction(text.strip(WHITESPACE))).denominator != 1
    ):
        return None
    return int64_or_none(int(fraction))


def lenient(cell) -> float:
    if isinstance(cell, str):
        match = DECIMAL.match(cell.lstrip(WHITESPACE))
        return float(match[0]) if match else 0.0
    return float(cell or 0)


def truncated(text: str) -> int | None:
    match = DECIMAL.match(text.lstrip(WHITESPACE))
    return int64_or_none(int(Fraction(match[0]))) if match else None


def leading_integer(text: str | None) -> int | None:
    match = re.match("[+-]?[0-9]+", (text or "").lstrip(WHITESPACE))
    return int64_or_none(int(match[0])) if match else None


def cast_value(text: str | None, sql_type: str):
    return {"INT": whole, "REAL": number, "TEXT": lambda value: value}[sql_type](text)


def key_of(text: str):
    return text if number(text) is None else Fraction(text.strip(WHITESPACE))


def type_of(text: str) -> str:
    non_digits = [
        character
        for character in text.removeprefix("-")
        if character not in "0123456789"
    ]
    return (
        "INTEGER"
        if text and not non_digits
        else "REAL" if non_digits in (["."], [","]) else "TEXT"
    )


def split_lines(text: str | None) -> list[str]:
    return text.removesuffix("\n").split("\n") if text else []


def split_fields(line: str) -> list[str]:
    return (
        [field.removesuffix("\r") for field in line.removesuffix(";").split(";")]
        if line
        else []
    )


def folded(name: str) -> bytes:
    return name.encode().lower()


def at(items: list, index: int | None):
    return items[index] if index is not None and index < len(items) else None
