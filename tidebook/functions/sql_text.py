"""Quoting and escaping helpers for building raw SQL statements."""


def identifier(*parts: str) -> str:
    """Escape and backtick-quote each part, and join them into a dot-separated SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
