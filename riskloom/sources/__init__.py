"""Input tables, their declared schemas and the parsing of landed feeds."""
