"""Domain jobs built from the operators: film exports, people records, staff sales and
retail order lines."""
