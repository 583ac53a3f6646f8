"""Invoice documents: rendering drafts as PDFs, extracting data from PDFs and screening files."""
