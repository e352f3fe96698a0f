"""Sources and sinks: declared-schema readers, text and document parsers, stores."""
