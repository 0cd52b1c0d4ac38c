"""DataFrame -> DataFrame operators that make up the models and reports."""
