"""PII span kinds: the candidate pattern and labeling rules for each.

Patterns are possessive and only start at a run boundary, so they match in linear time even on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Small gazetteers, written as regex alternations and matched case-insensitively.
_GIVEN_NAMES = (
    "ahmed|alice|ana|andreas|anna|carlos|carmen|claire|daniel|david|elena|elizabeth|emma|fatima|hans|james|jane|jean|"
    "john|jose|juan|julia|laura|lucia|luis|maria|marie|mary|michael|paul|peter|pierre|priya|robert|sarah|sophie|"
    "stefan|thomas|wei|william"
)
_STREET_WORDS = "avenue|ave|boulevard|blvd|drive|lane|road|rd|square|street|st"
_IBAN_COUNTRIES = "at|be|ch|de|dk|es|fi|fr|gb|ie|it|lu|nl|no|pl|pt|se"
_KEY_PREFIXES = "akia|ghp_|glpat-|sk-|sk_live_|xox[bp]-"

# Context words indicating that the following number or code is usually not PII.
NEGATIVE_CUES = "build|checksum|commit|hash|invoice|isbn|md5|model|order|part|release|serial|sha[0-9]*|sku|version"

_PHONE_CUES = (
    "call|cell|fax|handy|mobile|móvil|phone|tel|telefon|teléfono|telephone|téléphone"
)
_EMAIL_CUES = "contact|correo|courriel|e-?mail|kontakt|mail|write"


@dataclass(frozen=True)
class SpanKind:
    """Detection rules for one kind of PII span. All string fields except `name` are regular expressions.

    `pattern` finds candidates and only runs on texts that match the much cheaper `clue` prefilter. `check` strictly
    validates a candidate's format. `known` and `harmless` are gazetteers of PII and non-PII values, and `cues` are
    context words that precede this kind. Candidates of a `base` kind that pass `check` are PII regardless of the votes.
    """

    name: str
    clue: str
    pattern: str
    cues: str
    check: Callable[[Column], Column] | None = None
    known: str | None = None
    harmless: str | None = None
    base: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    total = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return length(_extract_digits(value)).between(13, 19) & (total % 10 == 0)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(translate(value, " ", ""), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


SPAN_KINDS = (
    SpanKind(
        "email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_EMAIL_CUES,
        check=lambda value: lit(True),
        known=r"\.(com|de|edu|es|fr|net|org|uk)$",
        harmless="^(info|no-?reply|sales|support)@",
        base=True,
    ),
    SpanKind(
        "ip",
        clue="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address|client|host|ip|login",
        check=lambda value: value.rlike(
            r"^(0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(\.|$)){4}$"
        ),
        harmless=r"^(0|10|127|192\.168|255)\.",
        base=True,
    ),
    SpanKind(
        "card",
        clue="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        cues="card|carte|karte|mastercard|tarjeta|visa",
        check=_passes_luhn,
        known=r"^(3[47]|4[0-9]|5[1-5]|6[05])([ -]?[0-9]){13,14}$",
        base=True,
    ),
    SpanKind(
        "phone",
        clue="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        check=lambda value: length(_extract_digits(value)).between(9, 15),
        known=r"^\+(1|33|34|44|49|52|54)[ (.-]",
        base=True,
    ),
    SpanKind(
        "local_phone",
        clue="[0-9]",
        pattern=r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        cues=_PHONE_CUES,
        check=lambda value: value.rlike(r"^\(?[2-9][0-9]{2}[^0-9]+[2-9]"),
        harmless=r"^\(?8(00|77|88)",
    ),
    SpanKind(
        "spelled_email",
        clue=r"[\[(]at[\])]",
        pattern=r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        cues=_EMAIL_CUES,
        known=r"\W(com|de|edu|es|fr|net|org|uk)$",
    ),
    SpanKind(
        "national_id",
        clue="[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="social security|ssn|taxpayer",
        check=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    SpanKind(
        "iban",
        clue="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account|compte|cuenta|iban|konto",
        check=_passes_mod_97,
        known=f"^({_IBAN_COUNTRIES})",
    ),
    SpanKind(
        "secret",
        clue="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        cues="api_?key|bearer|key|passwd|password|secret|token",
        known=f"^({_KEY_PREFIXES})",
    ),
    SpanKind(
        "birth_date",
        clue="[0-9]",
        pattern=r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        cues="birth|birthday|born|dob|geboren|nacimiento|naissance",
    ),
    SpanKind(
        "address",
        clue="[0-9]",
        pattern=r"(?<![0-9])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        cues="address|lives|resides|ship",
        known=f" ({_STREET_WORDS})$",
        harmless=f" (?!({_STREET_WORDS})$)[^ ]+$",
    ),
    SpanKind(
        "name",
        clue=" ",
        pattern=r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|señor|señora|signed",
        known=f"^({_GIVEN_NAMES}) ",
    ),
)
