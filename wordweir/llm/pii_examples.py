"""A small labelled training set for the PII tagger, for users who have none of their own.

All data is synthetic: random values in common formats, mixed with random words, plain sentences,
and the identifiers, function calls and paths found in technical text.
"""

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each template placeholder to (alphabet, minimum length, maximum length).
_PLACEHOLDERS = {
    "9": (digits, 1, 1),
    "N": (digits, 1, 3),
    "L": (digits, 5, 19),
    "D": (digits, 15, 16),
    "U": (ascii_uppercase, 1, 1),
    "C": (ascii_uppercase + "ÄÉÑ", 1, 16),
    "W": (ascii_lowercase + "é", 1, 9),
    "V": (ascii_lowercase, 8, 40),
    "H": (digits + "abcdef", 24, 64),
    "B": (digits + ascii_letters, 24, 44),
    "Z": ("!\"#$%&'()*+,-./:;<=>?[]^_`{|}~", 1, 4),
    "K": (digits + ascii_uppercase, 18, 18),
    "G": (ascii_uppercase, 2, 12),
}
_ASSIGNMENT_OPERATORS = (" =", "=", ":")
_PASSWORD_PREFIXES = [
    name + op for name in ("password", "secret") for op in _ASSIGNMENT_OPERATORS
]
_SECRET_PREFIXES = [
    *_PASSWORD_PREFIXES,
    *(name + op for name in ("token", "api_key") for op in _ASSIGNMENT_OPERATORS),
]
# Each entry is (PII kind, prefixes that may precede a value, value formats).
_PII_TEMPLATES = [
    (
        "email",
        ["", "", "email:", "contact"],
        ["W@W.W", "W.N@WN.W.W", "UW.UW@W.W", "W_W@W-W.W"],
    ),
    ("email", ["", "email:"], ["W[at]W.W", "W(at)W.W"]),
    ("email", ["", "", "", "email:", "contact"], ["W [at] W.W", "W [at] W [dot] W"]),
    ("ip", ["", "", "ip", "host"], ["N.N.N.N"]),
    (
        "ip",
        ["", "ip"],
        ["9999:db9:99a9::9a9e:999:9999", "fe99::9ff:fe99:9999:999a", "9999:db9::9"],
    ),
    (
        "card",
        ["", "card"],
        ["9999 9999 9999 9999", "9999-9999-9999-9999", "9999 999999 99999"],
    ),
    ("card", ["card", "card:", "card number", "visa"], ["D"]),
    (
        "phone",
        ["", "", "call", "phone:"],
        ["(999) 999-9999", "999-999-9999", "999.999.9999"],
    ),
    (
        "phone",
        ["", "", "tel."],
        ["+9 (999) 999-9999", "+99 99 9999 9999", "+9-999-999-9999"],
    ),
    (
        "phone",
        ["phone:", "tel.", "fax", "mobile"],
        ["9999999999", "999 9999999", "999-9999"],
    ),
    ("national_id", ["", "ssn", "ssn:"], ["999-99-9999"]),
    ("secret", [*_SECRET_PREFIXES, "bearer"], ['"H"', "H", "'B'", "B", "UK9", "B/B+B"]),
    (
        "secret",
        _PASSWORD_PREFIXES,
        ["WNW", "W9W", "UWN", "WN!", '"UWNW"', "'WN'", "UNWNUW"],
    ),
    ("secret", [""], ["ghp_B", "sk-B", "U9K"]),
    ("name", ["Mr.", "Mrs.", "Ms.", "Dr.", "Prof."], ["UW", "UW UW", "UW U. UW"]),
]
_FILLER_TEMPLATES = (
    ["W"] * 14 + ["UW"] * 4 + ["W,", "W.", "W.", "UW.", "UW,", "U", "V", "UV", "V."]
)
# Text that only resembles PII, and context keywords that are not followed by PII.
_HARD_NEGATIVE_TEMPLATES = [
    *[
        "N",
        "N.",
        "9999",
        "9999.",
        "L",
        "L",
        "D",
        "D.",
        "9.9",
        "9.9.",
        "N.N.N",
        "N,999",
        "N%",
    ],
    *[
        "$N.99",
        "9999-99-99",
        "99/99/9999",
        "99:99",
        "99:99:99",
        "9999-9999",
        "(9999)",
        "9999 9999",
    ],
    *[
        "WN",
        "U.",
        "U. UW",
        "U. UW.",
        "UW U. UW",
        "UW. UW",
        "UW UW",
        "UW. U. UW",
        "U, UW",
    ],
    *[
        "C",
        "C!!",
        "C,!!",
        "C-C",
        "W-W",
        "W's",
        "W.W",
        "@W",
        "#W",
        "|",
        "| W |",
        "=",
        "W = N",
    ],
    *[
        '"W"',
        "W###",
        "W$$$",
        "UW%%%",
        "W,&&&",
        "W.***",
        "D$$$",
        "https://W.W/W?W=L",
        "commit H",
    ],
    *[
        "(W)",
        "card W",
        "call W",
        "phone W",
        "token W",
        "secret W",
        "host UW",
        "contact W",
    ],
    *[
        "email W",
        "ip W",
        "-N.999999",
        "-N.NU",
        "'-N99'",
        "'+9.999999'",
        "'N,999,999,999'",
        "0xN9U",
    ],
    *[
        "'U9U99999'",
        '"9WN"',
        "GN.GN",
        "99 999 99999",
        "WN(W)(WN(UW))",
        "W.W.UW",
        '"W.W.UW"',
    ],
    *[
        "W.W_W",
        "WW.W_W",
        "WW.W.UWW",
        "'WW.WW'",
        "@W.W",
        "@W_W",
        "UWUWUWU9",
        "UW.GN_G",
        "/W/W9/W.W",
    ],
]
_NOISE_TEMPLATES = ["WZ", "W.Z", "UWZ", "UW.Z", "CZ", "ZW", "ZWZ", "Z", "NZ"]
# Placeholder values used instead of real secrets in source code and forms.
_PLACEHOLDER_TEMPLATES = [
    "UW",
    "UW,",
    "G",
    "W",
    "W,",
    "W_W",
    "W.W",
    "W()",
    "W.W(W)",
    '""',
    "$G_G",
    "<W>",
]
# Synthetic source code is built by joining identifiers with delimiters.
_IDENTIFIER_TEMPLATES = ["W"] * 5 + [
    "UW",
    "UW",
    "UWUW",
    "WUW",
    "UWUWUW",
    "G",
    "G_G",
    "W_W",
    "W_W_W",
    "N",
    "WN",
]
_IDENTIFIER_TEMPLATES += ["__W__", "_W", "_UW", "'W'", '"W"', "\u201cW\u201d"]
_CODE_DELIMITERS = [
    *"....((,)[]_/=:*-<>{}|+%\\",
    "()",
    "()",
    "):",
    "),",
    "::",
    "://",
    " = ",
    " (",
    " [",
]
# Sentences that use the context keywords without containing PII.
_SENTENCES = """
    Please contact the front desk if your card is lost or your phone does not ring.
    Choose a password that is hard to guess, and keep it secret from everyone.
    The parser reads the next token and returns its line number as an int.
    Each call opens a socket to the host on port 8080 and waits 30 seconds.
    Send mail (or a fax) to the office; a visa takes 10 to 14 days.
    password = getpass() and token = tokens[0] and secret = None
    connect(host, password= None, token= self.token, api_key= os.environ["KEY"])
    password: required, token: optional, secret: see above
    The IP header has 20 bytes, and the mask is 0xFFFF0000 or 0b1010.
    Set MAX_CONNECTION_ATTEMPTS to 100000, and pi to 3.14159265358979.
""".strip().splitlines()


def generate_example_sentences(
    count: int = 2500, seed: int = 0
) -> list[dict[str, list[str]]]:
    """Generate sentences as ``words`` and BIO ``labels``: O, or B- or I- plus the PII kind."""
    rng = Random(seed)

    def render_template(template: str) -> list[str]:
        specs = (_PLACEHOLDERS.get(char, (char, 1, 1)) for char in template)
        parts = (
            rng.choices(alphabet, k=rng.randint(*length_range))
            for alphabet, *length_range in specs
        )
        return "".join(map("".join, parts)).split()

    def generate_code_template() -> str:
        identifiers = rng.choices(_IDENTIFIER_TEMPLATES, k=rng.randint(1, 4))
        delimiters = [
            *rng.choices(_CODE_DELIMITERS, k=len(identifiers) - 1),
            rng.choice(["", "", *".(,)"]),
        ]
        return "".join(map("".join, zip(identifiers, delimiters)))

    def generate_fragment() -> list[str]:
        pools = [
            _FILLER_TEMPLATES,
            _HARD_NEGATIVE_TEMPLATES,
            _NOISE_TEMPLATES,
            _IDENTIFIER_TEMPLATES,
            _PLACEHOLDER_TEMPLATES,
            _SENTENCES,
        ]
        (pool,) = rng.choices(pools, [18, 14, 4, 18, 2, 1])
        if pool is _SENTENCES:
            return rng.choice(pool).split()
        prefix = (
            rng.choice(_SECRET_PREFIXES).split()
            if pool is _PLACEHOLDER_TEMPLATES
            else []
        )
        return prefix + render_template(
            generate_code_template()
            if pool is _IDENTIFIER_TEMPLATES
            else rng.choice(pool)
        )

    def generate_filler() -> list[str]:
        return [word for _ in range(rng.randint(0, 4)) for word in generate_fragment()]

    # Kinds with more prefixes and formats need more examples, so weight them higher.
    sentences = []
    weights = [
        8 + len(prefixes) + len(formats) for _, prefixes, formats in _PII_TEMPLATES
    ]
    while len(sentences) < count:
        words = generate_filler()
        labels = ["O"] * len(words)
        for kind, prefixes, formats in rng.choices(
            _PII_TEMPLATES, weights, k=rng.choice([0, 1, 1, 2])
        ):
            prefix, value, suffix = (
                rng.choice(prefixes).split(),
                render_template(rng.choice(formats)),
                generate_filler(),
            )
            value[-1] += rng.choice(["", "", "", "", ",", ".", ")"])
            words += prefix + value + suffix
            labels += (
                ["O"] * len(prefix) + [f"B-{kind}"] + [f"I-{kind}"] * (len(value) - 1)
            )
            labels += ["O"] * len(suffix)
        if words:
            sentences.append({"words": words, "labels": labels})
    return sentences


def create_examples_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(generate_example_sentences()))
