"""DataFrame-to-DataFrame operators: flattening, cleaning, warehouse steps and reports."""
