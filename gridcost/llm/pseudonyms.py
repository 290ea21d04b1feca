"""Replacing personal data by pseudonyms of the same format.

Numbers and dates go through a keyed Feistel network over their own digits or days: a permutation,
so equal values get equal pseudonyms in every document, different ones stay apart, and the result
is again a valid value of the format (a card number keeps a right check digit, a date is a date).
Names in addresses, keys and passwords have no numeric order; a keyed hash of the same length takes
their place. Everything is column expressions on the row; texts are not moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Characters in an account number (IBAN) of each country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_numbers() -> str:
    """A pattern of account numbers of all countries, in one piece or in groups of four."""
    forms = (
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]{{4}}){{{(n - 4) // 4}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
        for n, countries in IBAN_LENGTHS.items()
    )
    return rf"\b(?=[A-Z]{{2}}\d\d)(?:{'|'.join(forms)})\b"


_SECRET_NAME = r"(?i:password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key)"
_PHONES = (
    # With the country's code, in any grouping.
    r"(?<![\d+])(?:\+|00)[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}(?!\d|\.\d)",
    # In pairs of digits after a zero, or an area code with a zero and two groups.
    r"(?<![\d.,/-])0[1-9](?:[ .-]\d\d){4}(?![\d/-]|[.,]\d)",
    r"(?<![\d.,/-])(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ -])\d{3,4}[ -]\d{3,4}(?![\d/-]|[.,]\d)",
    # Three, three and four digits.
    r"(?<![\d.,/-])(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[ .-]\d{4}(?![\d/-]|[.,]\d)",
)
# Country codes of one and two digits; all others have three.
_COUNTRY_CODE = "^(?:00)?(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

# What is looked for, in this order where several could begin at one place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    # Anything right after an equals or quotation mark; after a colon or space, only what has a digit.
    "secret": rf"(?<=[:=] {{0,2}}[\"']?)(?<={_SECRET_NAME}[\"']? {{0,2}}[:=] {{0,2}}[\"']?)"
    r"(?:(?<=[=\"'])|(?=[^\s\"'<>]{0,99}\d))[^\s\"'<>]*[^\s\"'<>.,;:)]",
    "date": r"(?<![\d.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d|\d\d\.\d\d\.(?:19|20)\d\d)(?!\d)",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "phone": "|".join(_PHONES),
    "iban": _account_numbers(),
    "number": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
}
FIRST_DAY = "date'1900-01-01'"
# Days from then on that dates are permuted among, as a product for the two halves.
DAY_FACTORS = (250, 292)


def _network(a: str, b: str, mod_a: str, mod_b: str, name: str) -> str:
    """SQL of both halves after all rounds: in turn, each is moved by a keyed hash of the other."""
    moved = "({0} + bigint(conv(substr(sha2(concat_ws(':', _key, '{1}', {2}, {3}, i, {4}), 256), 1, 14), 16, 10))) % {5}"
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('a', {a}, 'b', {b}), (s, i) -> IF(i % 2 = 1,
        named_struct('a', {moved.format("s.a", name, mod_a, mod_b, "s.b", mod_a)}, 'b', s.b),
        named_struct('a', s.a, 'b', {moved.format("s.b", name, mod_a, mod_b, "s.a", mod_b)})))"""


def _digits(digits: str) -> str:
    """SQL of a permutation of the digit strings of one length (up to 36 digits)."""
    a, b = f"(length({digits}) div 2)", f"(length({digits}) - length({digits}) div 2)"
    power = "bigint(rpad('1', {0} + 1, '0'))"
    halves = _network(
        f"bigint(left({digits}, {a}))", f"bigint(right({digits}, {b}))", power.format(a), power.format(b), "digits"
    )
    return f"element_at(transform(array({halves}), h -> lpad(h.a, {a}, '0') || lpad(h.b, {b}, '0')), 1)"


def _sum_of_luhn(digits: str) -> str:
    """SQL of the digit sum in which every second digit counts double, the last digit first."""
    return f"""aggregate(transform(split(reverse({digits}), ''), (c, i) -> IF(c = '', 0, int(c) * (i % 2 + 1))), 0L,
        (s, x) -> s + x div 10 + x % 10)"""


def _let(value: str, name: str, body: str) -> str:
    """SQL of ``body`` with ``name`` bound to ``value``, which is worked out once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _in_place(digits: str) -> str:
    """SQL of ``v`` with its digits replaced, in turn, by ``digits``."""
    return f"""aggregate(split(v, ''), named_struct('t', '', 'k', 1), (s, c) -> IF(c RLIKE '[0-9]',
        named_struct('t', s.t || substr({digits}, s.k, 1), 'k', s.k + 1), named_struct('t', s.t || c, 'k', s.k)), s -> s.t)"""


def _rest_of_97(value: str) -> str:
    """SQL of the rest that an account number leaves; 1 if its check digits are right."""
    moved = f"regexp_replace(substr({value}, 5) || left({value}, 4), ' ', '')"
    return f"""aggregate(split({moved}, ''), 0L, (s, c) -> CASE WHEN c = '' THEN s
        WHEN c <= '9' THEN (s * 10 + int(c)) % 97 ELSE (s * 100 + ascii(c) - 55) % 97 END)"""


def _replacements() -> dict[str, str]:
    """SQL of the pseudonym of a value ``v`` of each kind; null where it isn't a valid one."""
    plain = "regexp_replace(v, '[^0-9]', '')"
    hashed = "sha2(concat_ws(':', _key, '{0}', v), 256)"
    body = "left(d, length(d) - 1)"
    card = _let(_digits(body), "e", f"e || ((10 - {_sum_of_luhn("(e || '0')")} % 10) % 10)")
    number = _let(plain, "d", f"IF({_sum_of_luhn('d')} % 10 = 0, {_let(card, 'n', _in_place('n'))}, NULL)")
    # The country's code stays in front of a phone number, or else its first digit.
    code = f"IF(v LIKE '+%' OR v LIKE '00%', length(regexp_extract(d, '{_COUNTRY_CODE}', 0)), 1)"
    phone = _let(code, "k", _let(f"left(d, k) || {_digits('substr(d, k + 1)')}", "n", _in_place("n")))
    phone = _let(plain, "d", f"IF(length(d) BETWEEN 8 AND 17, {phone}, NULL)")
    # Country and letters stay in an account number; its check digits are worked out anew.
    drafted = _let(plain, "d", _let(f"'00' || {_digits('substr(d, 3)')}", "n", _in_place("n")))
    checked = f"left(w, 2) || lpad(string(98 - {_rest_of_97('w')}), 2, '0') || substr(w, 5)"
    iban = f"IF({_rest_of_97('v')} = 1, {_let(drafted, 'w', checked)}, NULL)"
    parts = "transform(split(v, '[.]'), x -> bigint(x))"
    ip = _let(
        parts,
        "p",
        "IF(array_max(p) > 255, NULL, "
        + _let(
            _network("p[0] * 256 + p[1]", "p[2] * 256 + p[3]", "65536L", "65536L", "ip"),
            "h",
            "concat_ws('.', h.a div 256, h.a % 256, h.b div 256, h.b % 256)",
        )
        + ")",
    )
    a, b = DAY_FACTORS
    form = "CASE WHEN v LIKE '%-%' THEN 'yyyy-MM-dd' WHEN v LIKE '%/%' THEN 'dd/MM/yyyy' ELSE 'dd.MM.yyyy' END"
    iso = "IF(v LIKE '%-%', v, concat_ws('-', right(v, 4), substr(v, 4, 2), left(v, 2)))"
    halves = _network(f"bigint(n div {b})", f"bigint(n % {b})", f"{a}L", f"{b}L", "days")
    moved = _let(halves, "h", f"date_format(date_add({FIRST_DAY}, int(h.a * {b} + h.b)), {form})")
    date = _let(f"datediff(try_cast({iso} AS date), {FIRST_DAY})", "n", f"IF(n BETWEEN 0 AND {a * b - 1}, {moved}, NULL)")
    return {
        "email": f"left({hashed.format('email')}, 12) || substr(v, instr(v, '@'))",
        "access_key": f"'AKIA' || upper(left({hashed.format('access_key')}, 16))",
        "secret": f"left(repeat({hashed.format('secret')}, 1 + length(v) div 64), length(v))",
        "date": date,
        "ip": ip,
        "phone": phone,
        "iban": iban,
        "number": number,
    }


def pseudonymise(
    docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None, patterns: dict[str, str] | None = None
) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; rows and other columns stay.

    ``key`` decides the pseudonyms: with the same key, equal values stay linked over all tables. It
    is kept out of query plans and so out of logs. What has the form of a card number, account
    number, date or network address but isn't a valid one is left. Null stays null.
    ``count_col`` names a further column for the number of values replaced.
    """
    patterns = PATTERNS if patterns is None else patterns
    whole = "|".join(patterns.values())
    made = _replacements()
    cases = " ".join(f"WHEN v RLIKE '{_quoted(f'^(?:{p})$')}' THEN {made[k]}" for k, p in patterns.items() if k != "secret")
    # A secret can look like anything, so what no other pattern claims is one.
    cases += f" ELSE {made['secret']}" if "secret" in patterns else ""
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    text = f"c{names.index(text_col)}"
    # Most texts without a digit or an at sign are through after this first look.
    some = F.col(text).rlike(f"[0-9@]|{_SECRET_NAME}")
    # A table's values don't show in plans, as a literal would.
    hidden = docs.sparkSession.sql("SELECT * FROM VALUES (:key)", {"key": key}).scalar()
    found = (
        plain.withColumn(text, F.col(text).cast("string"))
        .withColumn("_key", hidden)
        .withColumn("_found", F.when(some, F.regexp_extract_all(text, F.lit(whole), F.lit(0))))
        .withColumn("_new", F.expr(f"transform(_found, v -> CASE {cases} END)"))
    )
    rest = F.split(text, whole, -1)
    woven = F.array_join(
        F.flatten(F.zip_with(rest, F.zip_with("_found", "_new", lambda v, n: F.coalesce(n, v)), _pair)), ""
    )
    out = found.withColumn(text, F.when(F.size("_found") > 0, woven).otherwise(F.col(text)))
    count = F.coalesce(F.size(F.filter("_new", lambda n: n.isNotNull())), F.lit(0)).cast("long")
    if not count_col:
        return out.select(*plain.columns).toDF(*names)
    return out.select(*plain.columns, F.greatest(count, F.lit(0)).alias("n")).toDF(*names, count_col)


def _pair(piece: Column, value: Column) -> Column:
    return F.array(piece, F.coalesce(value, F.lit("")))


def _quoted(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")
