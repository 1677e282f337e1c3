"""Generic DataFrame operators: calendar, relational, incremental, SCD2, fact, quality."""
