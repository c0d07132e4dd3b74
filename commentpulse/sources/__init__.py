"""Readers, page flattening, message decoding and result stores."""
