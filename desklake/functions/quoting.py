"""Quoting and escaping of identifiers and literals in SQL expressions."""


def identifier(*parts: str) -> str:
    """Quote a column name, or each part of a nested field path, so it can contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Quote and escape the text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
