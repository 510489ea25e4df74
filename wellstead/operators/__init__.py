"""Generic DataFrame operators, parameterised by column name and free of oil and gas logic."""
