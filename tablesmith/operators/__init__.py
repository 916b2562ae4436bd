"""Generic DataFrame -> DataFrame operators; they take column names as
arguments and know nothing about the data folder."""
