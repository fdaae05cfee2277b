"""Readers and writers. All paths accept any Hadoop file system URI."""
