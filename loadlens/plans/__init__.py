"""Parse saved execution plans into operator trees and analyze their costs."""
