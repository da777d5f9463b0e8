"""Writers: escaped text, sorted tables, JDBC and report files."""
