"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Values are found by pattern, validated, and replaced by another value of the same
format that depends on a secret key. A Feistel network permutes the value's digits
(or letters, octets, days): in each round the even positions are shifted by a keyed
hash of the odd ones, or the other way round. It is a permutation, so equal values
get equal pseudonyms in every document, and different ones stay different.

========================  ========================================================
card numbers              13 to 19 digits with a valid check digit, which is renewed
phone numbers             international, where the country code stays; and ten digits
                          as (ddd) ddd-dddd, ddd-ddd-dddd or ddd.ddd.dddd, where the
                          first and the fourth are 2 to 9
account numbers (IBAN)    with valid check digits, which are renewed; the country stays
social security numbers   ddd-dd-dddd with an assignable area, group and serial
IPv4 addresses            four octets up to 255
dates                     yyyy-mm-dd, dd.mm.yyyy, mm/dd/yyyy, or dd/mm/yyyy if the
                          other order gives no day; 1900-01-01 to 2099-11-12
e-mail addresses          letters and digits of the local part; the domain stays
access tokens             32 or more hexadecimal digits
========================  ========================================================

Everything runs as built-in column expressions. A null text stays null; texts
without such values are returned unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

CARD = r"(?<![\d.])(?:\d{13,19}+|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{4}(?!\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
NATIONAL = (r"(?<![\d.-])(?:\([2-9]\d\d\) ?[2-9]\d\d[ .-]?\d{4}|[2-9]\d\d-[2-9]\d\d-\d{4}"
            r"|[2-9]\d\d\.[2-9]\d\d\.\d{4})(?![\d-]|\.\d)")
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<![\d.]){OCTET}\.{OCTET}\.{OCTET}\.{OCTET}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d|\d\d/\d\d/(?:19|20)\d\d)(?![\d/-])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}"
TOKEN = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])"
#: The countries whose accounts have an IBAN.
COUNTRIES = ("AD AE AL AT AZ BA BE BG BH BR BY CH CR CY CZ DE DK DO EE EG ES FI FO FR GB GE GI GL GR GT HR HU IE IL "
             "IQ IS IT JO KW KZ LB LC LI LT LU LV LY MC MD ME MK MR MT MU NL NO PK PL PS PT QA RO RS SA SC SD SE SI "
             "SK SM ST SV TL TN TR UA VA VG XK").split()
#: Written in one piece or in groups of four; from the third group on each has a digit, which words lack.
ACCOUNT = (rf"(?<![0-9A-Za-z])(?:{'|'.join(COUNTRIES)})\d\d(?:[0-9A-Z]{{11,30}}+"
           r"| [0-9A-Z]{4}(?: (?=[A-Z]*\d)[0-9A-Z]{4}(?![0-9A-Za-z])){1,6}+(?: (?=[A-Z]*\d)[0-9A-Z]{1,3}(?![0-9A-Za-z]))?+)"
           r"(?![0-9A-Za-z])")
#: The card pattern has the only group; it comes first so that its number holds.
PERSONAL = "|".join([CARD, PHONE, SOCIAL, NATIONAL, ADDRESS, DATE, EMAIL, TOKEN, ACCOUNT])

#: Days from 1900-01-01 on are numbered in a grid of this many rows and columns.
DAY_ROWS, DAY_COLUMNS = 250, 292


DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permute(values: Column, sizes: Column, key: str) -> Column:
    """Keyed permutation of an array of integers, each from 0 up to below the size at its position."""
    def one_round(state: Column, number: Column) -> Column:
        fixed = F.filter(state, lambda _, i: i % 2 != number % 2)
        digest = F.sha2(F.concat_ws(",", F.lit(key), number.cast("string"), fixed.cast("array<string>")), 256)
        shift = lambda h, i: F.conv(F.substring(h, (F.floor(i / 2) * 5 % 55 + 1).cast("int"), F.lit(6)), 16, 10)
        return _bind(digest, lambda h: F.transform(state, lambda x, i: F.when(
            i % 2 == number % 2, (x + shift(h, i).cast("int")) % F.get(sizes, i)).otherwise(x)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), values, one_round)


def _characters(value: Column, key: str, *alphabets: str) -> Column:
    """Permute the characters of ``value`` that an alphabet has, each within its own; others stay."""
    def alphabet(c: Column) -> Column:
        out = F.lit("")
        for own in alphabets:
            out = F.when(F.instr(F.lit(own), c) > 0, F.lit(own)).otherwise(out)
        return out
    chars = lambda text: F.filter(F.split(text, ""), lambda c: c != "")
    signs = F.lit(f"[^{''.join(alphabets)}]")

    def render(plain: Column, new: Column) -> Column:
        letter = lambda k: F.substring(alphabet(F.element_at(plain, k)), F.element_at(new, k) + 1, F.lit(1))
        place = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), signs, F.lit("")))
        return F.array_join(F.transform(chars(value), lambda c, i: F.when(
            alphabet(c) != "", _bind(place(i), letter)).otherwise(c)), "")
    return _bind(chars(F.regexp_replace(value, signs, F.lit(""))), lambda plain: _bind(
        permute(F.transform(plain, lambda c: F.instr(alphabet(c), c) - 1),
                F.transform(plain, lambda c: F.length(alphabet(c))), key),
        lambda new: render(plain, new)))


def _check_digit(payload: Column) -> Column:
    """The digit that makes a card number valid, for the digits in front of it."""
    digits = F.filter(F.split(F.reverse(payload), ""), lambda c: c != "")
    doubled = F.transform(digits, lambda c, i: F.when(
        i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def _card(value: Column, key: str) -> Column:
    def renew(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        new = _bind(_characters(payload, key, DIGITS), lambda own: F.concat(own, _check_digit(own)))
        spaced = F.regexp_replace(new, F.lit(r"(\d{4})(?=\d)"), F.concat(F.lit("$1"), F.substring(value, 5, 1)))
        return F.when(_check_digit(payload) != F.right(digits, F.lit(1)), value).when(
            value.rlike("[ -]"), spaced).otherwise(new)
    return _bind(F.regexp_replace(value, "[ -]", ""), renew)


def _national(value: Column, key: str) -> Column:
    """A phone number of ten digits; equal numbers stay equal however they are written."""
    low = lambda i: F.when((i == 0) | (i == 3), 2).otherwise(0)
    digits = F.filter(F.split(F.regexp_replace(value, r"\D", ""), ""), lambda c: c != "")
    new = permute(F.transform(digits, lambda c, i: c.cast("int") - low(i)),
                  F.transform(digits, lambda c, i: F.lit(10) - low(i)), key)
    part = lambda own, first, size: F.substring(own, first, size)
    return _bind(F.array_join(F.transform(new, lambda x, i: (x + low(i)).cast("string")), ""), lambda own: F.concat(
        F.regexp_extract(value, r"^\(?", 0), part(own, 1, 3), F.regexp_extract(value, r"^\(?\d{3}(\D*)", 1),
        part(own, 4, 3), F.regexp_extract(value, r"(\D?)\d{4}$", 1), part(own, 7, 4)))


def _account(value: Column, key: str) -> Column:
    def check(country: Column, number: Column) -> Column:
        signs = F.filter(F.split(F.concat(number, country, F.lit("00")), ""), lambda c: c != "")
        rest = F.aggregate(F.transform(signs, lambda c: F.conv(c, 36, 10).cast("int")), F.lit(0),
                           lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)
        return F.format_string("%02d", F.lit(98) - rest)

    def renew(plain: Column) -> Column:
        country, number = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
        new = _bind(_characters(number, key, DIGITS, UPPER), lambda own: F.concat(country, check(country, own), own))
        return F.when(check(country, number) == F.substring(plain, 3, 2), F.when(
            value.contains(" "), F.regexp_replace(new, "(.{4})(?=.)", "$1 ")).otherwise(new))
    # What only looks like an account may be a card number behind a word.
    word = F.regexp_extract(value, r"^[A-Z]{2}(?:\d\d )?", 0)
    rest = F.substring(value, F.length(word) + 1, F.length(value))
    card = F.when(rest.rlike(f"^{CARD}$"), F.concat(word, _card(rest, key))).otherwise(value)
    return F.coalesce(_bind(F.regexp_replace(value, " ", ""), renew), card)


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permute(octets, F.array(*[F.lit(256)] * 4), key).cast("array<string>"), ".")


def _social(value: Column, key: str) -> Column:
    area, group, serial = (F.element_at(F.split(value, "-"), i).cast("int") for i in (1, 2, 3))
    # Area 666 is never assigned, so the areas above it move down by one.
    values = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return _bind(permute(values, F.array(F.lit(898), F.lit(99), F.lit(9999)), key), lambda v: F.format_string(
        "%03d-%02d-%04d", F.get(v, F.lit(0)) + 1 + (F.get(v, F.lit(0)) >= 665).cast("int"),
        F.get(v, F.lit(1)) + 1, F.get(v, F.lit(2)) + 1))


def _date(value: Column, order: str, key: str) -> Column:
    """A date written in the given order; null if there is no such day."""
    patterns = {"yyyy-MM-dd": r"(\d+)-(\d+)-(\d+)", "dd.MM.yyyy": r"(\d+).(\d+).(\d+)",
                "MM/dd/yyyy": r"(\d+)/(\d+)/(\d+)", "dd/MM/yyyy": r"(\d+)/(\d+)/(\d+)"}
    iso = {"yyyy-MM-dd": "$1-$2-$3", "dd.MM.yyyy": "$3-$2-$1", "MM/dd/yyyy": "$3-$1-$2", "dd/MM/yyyy": "$3-$2-$1"}
    first = F.lit("1900-01-01").cast("date")
    day = F.date_diff(F.regexp_replace(value, patterns[order], iso[order]).try_cast("date"), first)
    grid = lambda n: permute(F.array(F.floor(n / DAY_COLUMNS).cast("int"), n % DAY_COLUMNS),
                             F.array(F.lit(DAY_ROWS), F.lit(DAY_COLUMNS)), key)
    return _bind(day, lambda n: F.when(n < DAY_ROWS * DAY_COLUMNS, _bind(grid(n), lambda v: F.date_format(
        F.date_add(first, F.get(v, F.lit(0)) * DAY_COLUMNS + F.get(v, F.lit(1))), order))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``PERSONAL``; values that fail validation stay."""
    at = F.instr(value, F.lit("@"))
    country = F.regexp_extract(value, r"^\+(?:\d{1,3}(?=[ .(-]))?", 0)
    dates = [_date(value, order, key) for order in ("MM/dd/yyyy", "dd/MM/yyyy")]
    return (F.when(at > 0, F.concat(
                _characters(F.substring(value, F.lit(1), at - 1), key, DIGITS, LOWER, UPPER),
                F.substring(value, at, F.length(value))))
            .when(value.startswith("+"), F.concat(country, _characters(
                F.substring(value, F.length(country) + 1, F.length(value)), key, DIGITS)))
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _address(value, key))
            .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _social(value, key))
            .when(value.rlike(r"^(?:\(|\d{3}([-.])\d{3}\1\d{4}$)"), _national(value, key))
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), F.coalesce(_date(value, "yyyy-MM-dd", key), value))
            .when(value.rlike(r"^\d\d\.\d\d\.\d{4}$"), F.coalesce(_date(value, "dd.MM.yyyy", key), value))
            .when(value.contains("/"), F.coalesce(*dates, value))
            .when(value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), F.when(
                value.rlike("[A-F]"), _characters(value, key, "0123456789ABCDEF"))
                .otherwise(_characters(value, key, "0123456789abcdef")))
            .when(value.rlike("^[A-Z]"), _account(value, key))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with every personal value in the texts replaced by its pseudonym under ``key``."""
    text = F.col(column)
    between = F.split(text, PERSONAL, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), 0), lambda v: pseudonym(v, key))
    joined = F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    # Every personal value has a digit or an @, which most texts lack and which is quick to see.
    return docs.withColumn(column, F.when(text.rlike("[0-9@]") & text.rlike(PERSONAL), joined).otherwise(text))
