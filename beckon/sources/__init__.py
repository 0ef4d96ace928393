"""Read raw exports, parse them into typed tables, and write text files for downstream tools."""
