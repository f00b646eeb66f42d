"""Column builders: conforming raw fields, sentiment, themes and shared measures."""
