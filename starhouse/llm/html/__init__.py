"""Extract the main text of web pages by scoring HTML block nodes with gradient-boosted trees."""
