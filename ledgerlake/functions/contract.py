"""The sales record contract as data and as column predicates.

A record is a JSON object with 49 required keys: 44 user fields from the
outside API and five added at landing.  Four keys may hold JSON null.  Extra
keys are allowed.  Format rules apply to text values only; missing, null and
wrongly typed values are reported by the field rule alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 49 contract keys in record order: 44 user fields, then the five landing fields.
CONTRACT_FIELDS = [
    "id", "username", "password", "email", "company_email", "name", "first_name", "last_name",
    "full_name", "prefix", "suffix", "phone", "cell", "address", "street_address", "city",
    "state", "postal_code", "country", "latitude", "longitude", "timezone", "dob", "age",
    "gender", "job", "company", "ssn", "credit_card", "credit_card_provider", "iban", "ipv4",
    "ipv6", "mac_address", "user_agent", "url", "domain", "picture", "avatar", "uuid", "md5",
    "sha1", "sha256", "locale",
    "quantity", "product_id", "product_name", "unit_price", "event_ts",
]

# Keys whose value may be JSON null (the key itself is still required).
NULLABLE_FIELDS = {"company_email", "prefix", "suffix", "cell"}

# Keys holding numbers: decimals accept any JSON number or its text, integers a whole one.
DECIMAL_FIELDS = {"latitude", "longitude", "unit_price"}
INTEGER_FIELDS = {"age", "quantity"}

# Which keys each format rule checks.
FORMAT_RULES = {
    "uuid": ["id", "uuid"],
    "email": ["email", "company_email"],
    "ip": ["ipv4", "ipv6"],
    "url": ["url", "picture", "avatar"],
    "date": ["dob"],
}

DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"

UUID_TEXT = (r"^([0-9a-fA-F]{32}"
             r"|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\z")

_EMAIL_ATOM = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
_LABEL = r"[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
EMAIL_TEXT = rf"^{_EMAIL_ATOM}(\.{_EMAIL_ATOM})*@{_LABEL}(\.{_LABEL})+\z"

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_TEXT = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"


def _ipv6_pattern() -> str:
    """IPv6 text forms: eight groups, one optional ``::``, optional trailing dotted quad."""
    h = "[0-9A-Fa-f]{1,4}"
    quad = rf"{_OCTET}(\.{_OCTET}){{3}}"
    forms = []
    for tail_groups, tail in ((8, ""), (6, quad)):
        if tail:
            forms.append(rf"({h}:){{6}}{tail}")
        else:
            forms.append(rf"{h}(:{h}){{7}}")
        # With '::' standing for at least one group: left groups + right groups <= tail_groups - 1.
        for left in range(0, tail_groups):
            right_max = tail_groups - 1 - left
            left_part = "" if left == 0 else rf"{h}(:{h}){{{left - 1}}}"
            if tail:
                right_part = rf"({h}:){{0,{right_max}}}{tail}"
            else:
                right_part = "" if right_max == 0 else rf"({h}(:{h}){{0,{right_max - 1}}})?"
            forms.append(rf"{left_part}::{right_part}")
    return "^(" + "|".join(f"({f})" for f in forms) + r")\z"


IPV6_TEXT = _ipv6_pattern()

_HOST = r"([A-Za-z0-9._~%!$&'()*+,;=-]+|\[[0-9A-Fa-f:.]+\])"
URL_TEXT = rf"^[Hh][Tt][Tt][Pp][Ss]?://{_HOST}(:[0-9]{{1,5}})?([/?#][^\s\p{{Cntrl}}]*)?\z"


def uuid_ok(text: Column) -> Column:
    return text.rlike(UUID_TEXT)


def email_ok(text: Column) -> Column:
    local = F.substring_index(text, "@", 1)
    return text.rlike(EMAIL_TEXT) & (F.length(text) <= 254) & (F.length(local) <= 64)


def ip_ok(text: Column) -> Column:
    return text.rlike(IPV4_TEXT) | text.rlike(IPV6_TEXT)


def url_ok(text: Column) -> Column:
    return text.rlike(URL_TEXT) & (F.length(text) <= 2083)
