SELECT grp, id FROM documents
