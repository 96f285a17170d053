"""Sources and sinks: landed pages, price lists, the table store and JDBC export."""
