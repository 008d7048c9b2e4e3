"""Jobs composed from the operators. Each package's `queries` module runs them on a data directory."""
