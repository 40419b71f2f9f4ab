"""RAG pipeline for the sales assistant: documents, chunking, embeddings, vector search, prompts and answers."""
