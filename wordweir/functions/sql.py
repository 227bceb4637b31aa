"""Building blocks for SQL expressions."""

from collections.abc import Collection

# A Spark SQL expression string.
Sql = str


def quote(text: str) -> Sql:
    """Quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    # Escape "${" so that the parser does not apply variable substitution to "${name}".
    return "'" + escaped.replace("${", "\\u0024{") + "'"


def is_in(value: Sql, words: Collection[str]) -> Sql:
    """Check whether ``value`` is in a fixed collection of strings, such as the stop words."""
    return (
        f"({value} IN ({', '.join(map(quote, sorted(words)))}))" if words else "false"
    )


def let(body: Sql, /, **bindings: Sql) -> Sql:
    """Evaluate each binding once and make it available to ``body`` and to later bindings."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def drop_first(items: Sql, n: Sql | int = 1) -> Sql:
    """Drop the first ``n`` elements of an array."""
    return f"slice({items}, {n} + 1, size({items}))"


def fingerprint(*values: Sql) -> Sql:
    """Hash nested values into a compact key to use in their place in joins and aggregations."""
    return f"md5(to_json(struct({', '.join(values)})))"


def short_fingerprint(*values: Sql) -> Sql:
    """Return ``fingerprint`` as binary, at half the size, for keys that are never displayed."""
    return f"unhex({fingerprint(*values)})"
