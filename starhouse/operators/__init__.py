"""Generic DataFrame operators for dimensional modelling, independent of the news domain."""
