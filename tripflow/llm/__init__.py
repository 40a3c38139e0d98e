"""Training-data operators over tables of documents, web pages and conversations."""
