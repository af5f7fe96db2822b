"""DataFrame operators: rules, windows, tables and ordered scans."""
