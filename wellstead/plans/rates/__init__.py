"""Parse and validate wide-format daily rate files and convert them to monthly volumes."""
